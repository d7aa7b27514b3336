-- Yield per area of each crop after each preceding crop.
WITH harvest AS (
  SELECT DISTINCT line_id, event_id, start_date, total_yield FROM event_lines
  WHERE is_active = 1 AND action_type = 'HARVESTING'
), planted AS (
  SELECT event_id, min(start_date) AS planted_on FROM event_lines
  WHERE is_active = 1 AND action_type = 'PLANTING' AND start_date IS NOT NULL GROUP BY event_id
), ordered AS (
  SELECT e.partition_id, e.event_id, c.crop, row_number() OVER w AS seq, lag(c.crop) OVER w AS previous_crop
  FROM farm_events e JOIN planted p ON p.event_id = e.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
  WHERE e.partition_id IS NOT NULL WINDOW w AS (PARTITION BY e.partition_id ORDER BY p.planted_on, e.event_id)
), yields AS (SELECT event_id, sum(coalesce(total_yield, 0)) AS y FROM harvest GROUP BY event_id)
SELECT previous_crop, crop, count(*) AS cycles, CAST(sum(m.area) AS DECIMAL(28,2)) AS total_area, CAST(sum(y) AS DECIMAL(28,2)) AS total_yield,
       CAST(sum(y) AS DOUBLE) / CAST(sum(m.area) AS DOUBLE) AS yield_per_area
FROM ordered o JOIN yields USING (event_id) JOIN company_map m ON m.id = o.partition_id AND m.area > 0
WHERE seq > 1 GROUP BY previous_crop, crop
