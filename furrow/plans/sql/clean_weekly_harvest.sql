-- Weekly harvest as recorded, from misspelt lines, rejected and clean.
WITH h AS (
  SELECT DISTINCT line_id, event_id, start_date, total_yield, action_type = 'HARVESTING' AS plain FROM event_lines
  WHERE is_active = 1 AND levenshtein(upper(trim(action_type, chr(9) || chr(10) || chr(13) || ' ')), 'HARVESTING') <= 3
), hc AS (
  SELECT h.*, c.crop FROM h LEFT JOIN farm_events e ON e.event_id = h.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
), m AS (
  SELECT crop, median(CAST(total_yield AS DECIMAL(28,4))) AS crop_median FROM hc WHERE plain AND total_yield > 0 GROUP BY crop
), r AS (
  SELECT hc.*, coalesce(total_yield <= 0 OR total_yield > 100 * crop_median, false) AS rejected
  FROM hc LEFT JOIN m ON m.crop IS NOT DISTINCT FROM hc.crop
), w AS (
  SELECT CAST(year(start_date) AS INT) AS year, CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS week,
         coalesce(sum(total_yield) FILTER (WHERE plain), 0) AS recorded, coalesce(sum(total_yield) FILTER (WHERE NOT plain), 0) AS respelled,
         coalesce(sum(total_yield) FILTER (WHERE rejected), 0) AS rejected, count(*) FILTER (WHERE NOT rejected) AS clean_lines
  FROM r GROUP BY 1, 2
)
SELECT year, week, CAST(recorded AS DECIMAL(28,2)) AS recorded_yield, CAST(respelled AS DECIMAL(28,2)) AS respelled_yield,
       CAST(rejected AS DECIMAL(28,2)) AS rejected_yield, CAST(recorded + respelled - rejected AS DECIMAL(28,2)) AS clean_yield, clean_lines
FROM w
