-- Ready and not-ready preparation batches per block of land.
SELECT bl.block_id, max(bl.block_name) AS block_name, count(*) AS batches,
       count(*) FILTER (WHERE lp.ready_for_planting = 1) AS ready_batches,
       count(*) FILTER (WHERE lp.ready_for_planting IS DISTINCT FROM 1) AS not_ready_batches,
       count(DISTINCT lp.event_id) AS cycles
FROM land_prep_batches lp
LEFT JOIN farm_events e ON e.event_id = lp.event_id
LEFT JOIN company_map m ON m.id = e.partition_id
LEFT JOIN farm_blocks bl ON bl.block_id = m.block_id
GROUP BY bl.block_id
