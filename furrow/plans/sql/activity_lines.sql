-- Every live line once, with label, area, crop, colour and date parts.
WITH l AS (SELECT DISTINCT * FROM event_lines WHERE is_active = 1)
SELECT l.line_id, l.event_id, b.block_name || ' ' || m.partition_name AS block_label, m.area, c.crop, c.color_code,
       l.action_type, l.start_date, CAST(CASE WHEN month(l.start_date) = 1 AND weekofyear(l.start_date) >= 52 THEN 0 WHEN month(l.start_date) = 12 AND weekofyear(l.start_date) = 1 THEN 53 ELSE weekofyear(l.start_date) END AS INT) AS week, CAST(year(l.start_date) AS INT) AS year,
       monthname(l.start_date) AS month_name, l.total_yield
FROM l
LEFT JOIN farm_events e ON e.event_id = l.event_id
LEFT JOIN company_map m ON m.id = e.partition_id
LEFT JOIN farm_blocks b ON b.block_id = m.block_id
LEFT JOIN crops c ON c.crop_id = e.crop_id
