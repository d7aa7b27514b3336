-- Planned field work of the next 28 days per day, partition label and action.
WITH live AS (SELECT DISTINCT * FROM event_lines WHERE is_active = 1)
SELECT x.start_date, b.block_name || ' ' || m.partition_name AS block_label, x.action_type,
       count(*) AS lines, count(DISTINCT x.event_id) AS cycles
FROM live x
LEFT JOIN farm_events e ON e.event_id = x.event_id
LEFT JOIN company_map m ON m.id = e.partition_id
LEFT JOIN farm_blocks b ON b.block_id = m.block_id
WHERE x.start_date > ${as_of} AND x.start_date <= ${as_of} + INTERVAL 28 DAY AND x.action_type IS NOT NULL
GROUP BY ALL
