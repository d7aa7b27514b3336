-- Each crop's weekly harvest beside the previous week's and the change.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), w AS (
  SELECT crop, CAST(date_trunc('week', start_date) AS DATE) AS week_start,
         CAST(sum(coalesce(total_yield, 0)) AS DECIMAL(28,2)) AS total_yield
  FROM hc WHERE start_date IS NOT NULL GROUP BY ALL
)
SELECT w.crop, w.week_start, w.total_yield, CAST(coalesce(p.total_yield, 0) AS DECIMAL(28,2)) AS previous_yield,
       CAST(w.total_yield - coalesce(p.total_yield, 0) AS DECIMAL(28,2)) AS change
FROM w LEFT JOIN w p ON p.crop IS NOT DISTINCT FROM w.crop AND p.week_start = w.week_start - INTERVAL 7 DAY
