-- Share of each crop's harvest per whole week after planting.
WITH harvest AS (
  SELECT DISTINCT line_id, event_id, start_date, total_yield FROM event_lines
  WHERE is_active = 1 AND action_type = 'HARVESTING'
), planted AS (
  SELECT event_id, min(start_date) AS planted_on FROM event_lines
  WHERE is_active = 1 AND action_type = 'PLANTING' AND start_date IS NOT NULL GROUP BY event_id
), picked AS (
  SELECT c.crop, h.event_id, CAST(floor((h.start_date - p.planted_on) / 7) AS INT) AS weeks_after, coalesce(h.total_yield, 0) AS y
  FROM harvest h JOIN planted p ON p.event_id = h.event_id AND h.start_date >= p.planted_on
  LEFT JOIN farm_events e ON e.event_id = h.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
), curve AS (
  SELECT crop, weeks_after, count(DISTINCT event_id) AS cycles, CAST(sum(y) AS DECIMAL(28,2)) AS total_yield FROM picked GROUP BY ALL
)
SELECT *, CAST(total_yield AS DOUBLE) / nullif(CAST(sum(total_yield) OVER (PARTITION BY crop) AS DOUBLE), 0) AS yield_share FROM curve
