-- Days from planting to first harvest per crop name.
WITH live AS (SELECT DISTINCT * FROM event_lines WHERE is_active = 1), t AS (
  SELECT event_id, min(start_date) FILTER (WHERE action_type = 'PLANTING') AS p,
         min(start_date) FILTER (WHERE action_type = 'HARVESTING') AS h
  FROM live WHERE event_id IS NOT NULL GROUP BY event_id
), d AS (
  SELECT c.crop, CAST(t.h - t.p AS INT) AS days FROM t
  LEFT JOIN farm_events e ON e.event_id = t.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
  WHERE t.h - t.p >= 0
)
SELECT crop, count(*) AS cycles, min(days) AS min_days, max(days) AS max_days, avg(days) AS avg_days,
       CAST(median(days) AS DOUBLE) AS median_days
FROM d GROUP BY crop
