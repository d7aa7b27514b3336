-- Every state of the weekly harvest totals, recomputed from the lines keyed by the end of each day.
WITH h AS (
  SELECT DISTINCT line_id, event_id, start_date, total_yield, CAST(recorded_at AS DATE) AS known FROM event_lines
  WHERE is_active = 1 AND action_type = 'HARVESTING' AND recorded_at IS NOT NULL
), w AS (
  SELECT c.crop, CAST(year(start_date) AS INT) AS year, CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS week,
         known, total_yield
  FROM h LEFT JOIN farm_events e ON e.event_id = h.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
), d AS (SELECT DISTINCT crop, year, week, known FROM w)
SELECT d.crop, d.year, d.week, d.known AS valid_from,
       (SELECT min(n.known) FROM d n WHERE n.crop IS NOT DISTINCT FROM d.crop AND n.year IS NOT DISTINCT FROM d.year
        AND n.week IS NOT DISTINCT FROM d.week AND n.known > d.known) AS valid_to,
       count(*) AS harvest_lines, CAST(sum(w.total_yield) AS DECIMAL(28,2)) AS total_yield
FROM d JOIN w ON w.crop IS NOT DISTINCT FROM d.crop AND w.year IS NOT DISTINCT FROM d.year AND w.week IS NOT DISTINCT FROM d.week AND w.known <= d.known
GROUP BY ALL
