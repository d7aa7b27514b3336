-- Runs of picking days per cycle, each day at most three days after the previous one.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), d AS (
  SELECT event_id, start_date, sum(coalesce(total_yield, 0)) AS y FROM harvest
  WHERE event_id IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag(start_date) OVER (PARTITION BY event_id ORDER BY start_date) IS NULL
                   OR start_date - lag(start_date) OVER (PARTITION BY event_id ORDER BY start_date) > 3 THEN 1 ELSE 0 END AS new_run
  FROM d
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY event_id ORDER BY start_date) AS run FROM marked
)
SELECT event_id, min(start_date) AS session_start, max(start_date) AS session_end, count(*) AS harvest_days,
       CAST(sum(y) AS DECIMAL(28,2)) AS total_yield
FROM runs GROUP BY event_id, run
