-- Every live planting per distinct (cycle, day, readiness value) of its batches.
WITH p AS (
  SELECT l.event_id, l.start_date, lp.ready_for_planting,
         b.block_name || ' ' || m.partition_name AS block_label, c.crop, c.color_code
  FROM event_lines l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  LEFT JOIN land_prep_batches lp ON lp.event_id = l.event_id
  WHERE l.is_active = 1 AND l.action_type = 'PLANTING'
  GROUP BY ALL
), counts AS (SELECT event_id, count(*) AS n FROM land_prep_batches GROUP BY event_id)
SELECT p.event_id, p.start_date, p.ready_for_planting, p.block_label, p.crop, p.color_code,
       CASE WHEN p.ready_for_planting = 1 THEN 'Cleared' ELSE 'Not Cleared' END AS status,
       coalesce(counts.n, 0) AS batch_count
FROM p LEFT JOIN counts ON counts.event_id = p.event_id
