-- Harvest lines, total and mean yield per crop name and calendar month.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
)
SELECT crop, CAST(year(start_date) AS INT) AS year, CAST(month(start_date) AS INT) AS month, count(*) AS harvest_lines,
       CAST(sum(total_yield) AS DECIMAL(28,2)) AS total_yield, avg(CAST(total_yield AS DOUBLE)) AS avg_yield
FROM hc WHERE start_date IS NOT NULL GROUP BY ALL
