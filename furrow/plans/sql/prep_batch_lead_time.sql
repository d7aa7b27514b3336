-- Days each land-preparation batch came before its cycle's planting.
WITH p AS (
  SELECT event_id, min(start_date) AS planting_date FROM event_lines
  WHERE is_active = 1 AND action_type = 'PLANTING' GROUP BY event_id
)
SELECT b.batch_id, b.event_id, p.planting_date, b.prepared_on, CAST(p.planting_date - b.prepared_on AS INT) AS lead_days,
       b.ready_for_planting, CASE WHEN b.ready_for_planting = 1 THEN 'Cleared' ELSE 'Not Cleared' END AS status
FROM land_prep_batches b JOIN p ON p.event_id = b.event_id
WHERE b.event_id IS NOT NULL AND b.prepared_on IS NOT NULL AND p.planting_date IS NOT NULL
