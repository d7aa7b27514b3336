-- Each crop's daily harvest with its running total for the calendar year.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), d AS (
  SELECT crop, start_date, CAST(sum(coalesce(total_yield, 0)) AS DECIMAL(28,2)) AS day_yield
  FROM hc WHERE start_date IS NOT NULL GROUP BY crop, start_date
)
SELECT crop, start_date, day_yield,
       CAST(sum(day_yield) OVER (PARTITION BY crop, year(start_date) ORDER BY start_date) AS DECIMAL(28,2)) AS ytd_yield
FROM d
