-- Land area planted with each crop name in each calendar year, each partition once.
WITH x AS (
  SELECT DISTINCT c.crop, CAST(year(l.start_date) AS INT) AS year, m.id, m.area
  FROM event_lines l JOIN farm_events e ON e.event_id = l.event_id
  JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  WHERE l.is_active = 1 AND l.action_type = 'PLANTING' AND l.start_date IS NOT NULL
)
SELECT crop, year, count(*) AS partitions, CAST(sum(area) AS DECIMAL(28,2)) AS planted_area FROM x GROUP BY crop, year
