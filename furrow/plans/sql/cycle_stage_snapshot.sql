-- The stage each crop cycle has reached on the report date.
WITH s AS (
  SELECT event_id, start_date, action_type,
         row_number() OVER (PARTITION BY event_id ORDER BY start_date DESC,
           CASE action_type WHEN 'UPROOTING' THEN 4 WHEN 'HARVESTING' THEN 3 WHEN 'PLANTING' THEN 2 ELSE 1 END DESC) AS rn
  FROM event_lines
  WHERE is_active = 1 AND event_id IS NOT NULL AND start_date <= ${as_of}
    AND action_type IN ('NURSERY', 'PLANTING', 'HARVESTING', 'UPROOTING')
), x AS (SELECT * FROM s WHERE rn = 1)
SELECT x.event_id, b.block_name || ' ' || m.partition_name AS block_label, c.crop, x.action_type AS stage,
       x.start_date AS stage_date, CAST(${as_of} - x.start_date AS INT) AS days_since
FROM x
LEFT JOIN farm_events e ON e.event_id = x.event_id
LEFT JOIN company_map m ON m.id = e.partition_id
LEFT JOIN farm_blocks b ON b.block_id = m.block_id
LEFT JOIN crops c ON c.crop_id = e.crop_id
