-- True harvest per crop name and calendar week.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
)
SELECT crop, CAST(year(start_date) AS INT) AS year, CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS week,
       count(*) AS harvest_lines, CAST(sum(total_yield) AS DECIMAL(28,2)) AS total_yield
FROM hc GROUP BY ALL
