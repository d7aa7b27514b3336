-- Cycles with no field work for over 60 days before the report date that were never uprooted.
WITH x AS (
  SELECT event_id, max(start_date) AS last_activity, bool_or(action_type = 'UPROOTING') AS uprooted
  FROM event_lines WHERE is_active = 1 AND event_id IS NOT NULL AND start_date <= ${as_of}
  GROUP BY event_id
)
SELECT x.event_id, b.block_name || ' ' || m.partition_name AS block_label, c.crop, x.last_activity,
       CAST(${as_of} - x.last_activity AS INT) AS idle_days
FROM x
LEFT JOIN farm_events e ON e.event_id = x.event_id
LEFT JOIN company_map m ON m.id = e.partition_id
LEFT JOIN farm_blocks b ON b.block_id = m.block_id
LEFT JOIN crops c ON c.crop_id = e.crop_id
WHERE NOT coalesce(x.uprooted, false) AND ${as_of} - x.last_activity > 60
