-- Live calendar activity summed per label, area, crop, colour, action, year, week and month.
WITH calendar_lines AS (
  SELECT DISTINCT line_id, event_id, start_date, action_type, total_yield
  FROM event_lines
  WHERE is_active = 1
    AND start_date >= CAST(date_trunc('year', ${as_of}) AS DATE)
    AND action_type IS NOT NULL AND action_type <> 'NURSERY'
), weekly AS (
  SELECT b.block_name || ' ' || m.partition_name AS block_label, m.area, c.crop, c.color_code, l.action_type,
         CAST(year(l.start_date) AS INT) AS year,
         CAST(CASE WHEN month(l.start_date) = 1 AND weekofyear(l.start_date) >= 52 THEN 0 WHEN month(l.start_date) = 12 AND weekofyear(l.start_date) = 1 THEN 53 ELSE weekofyear(l.start_date) END AS INT) AS week,
         month(l.start_date) AS month,
         monthname(l.start_date) AS month_name,
         CAST(SUM(l.total_yield) AS DECIMAL(28,2)) AS total_yield
  FROM calendar_lines l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  GROUP BY ALL
)
SELECT block_label, area, crop, color_code, action_type, year, week, month_name, total_yield
FROM weekly
