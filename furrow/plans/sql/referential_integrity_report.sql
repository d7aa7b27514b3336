-- Missing and dangling references along every link of the farm schema.
SELECT 'event_lines.event_id->farm_events.event_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.event_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.event_id IS NOT NULL AND x.event_id NOT IN (SELECT event_id FROM farm_events WHERE event_id IS NOT NULL)) AS dangling_refs,
       count(DISTINCT x.event_id) FILTER (WHERE x.event_id IS NOT NULL AND x.event_id NOT IN (SELECT event_id FROM farm_events WHERE event_id IS NOT NULL)) AS dangling_values
FROM event_lines x
UNION ALL
SELECT 'land_prep_batches.event_id->farm_events.event_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.event_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.event_id IS NOT NULL AND x.event_id NOT IN (SELECT event_id FROM farm_events WHERE event_id IS NOT NULL)) AS dangling_refs,
       count(DISTINCT x.event_id) FILTER (WHERE x.event_id IS NOT NULL AND x.event_id NOT IN (SELECT event_id FROM farm_events WHERE event_id IS NOT NULL)) AS dangling_values
FROM land_prep_batches x
UNION ALL
SELECT 'farm_events.partition_id->company_map.id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.partition_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.partition_id IS NOT NULL AND x.partition_id NOT IN (SELECT id FROM company_map WHERE id IS NOT NULL)) AS dangling_refs,
       count(DISTINCT x.partition_id) FILTER (WHERE x.partition_id IS NOT NULL AND x.partition_id NOT IN (SELECT id FROM company_map WHERE id IS NOT NULL)) AS dangling_values
FROM farm_events x
UNION ALL
SELECT 'company_map.block_id->farm_blocks.block_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.block_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.block_id IS NOT NULL AND x.block_id NOT IN (SELECT block_id FROM farm_blocks WHERE block_id IS NOT NULL)) AS dangling_refs,
       count(DISTINCT x.block_id) FILTER (WHERE x.block_id IS NOT NULL AND x.block_id NOT IN (SELECT block_id FROM farm_blocks WHERE block_id IS NOT NULL)) AS dangling_values
FROM company_map x
UNION ALL
SELECT 'farm_events.crop_id->crops.crop_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.crop_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.crop_id IS NOT NULL AND x.crop_id NOT IN (SELECT crop_id FROM crops WHERE crop_id IS NOT NULL)) AS dangling_refs,
       count(DISTINCT x.crop_id) FILTER (WHERE x.crop_id IS NOT NULL AND x.crop_id NOT IN (SELECT crop_id FROM crops WHERE crop_id IS NOT NULL)) AS dangling_values
FROM farm_events x
UNION ALL
SELECT 'crops_yield_project.crop_id->crops.crop_id' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE x.crop_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE x.crop_id IS NOT NULL AND x.crop_id NOT IN (SELECT crop_id FROM crops WHERE crop_id IS NOT NULL)) AS dangling_refs,
       count(DISTINCT x.crop_id) FILTER (WHERE x.crop_id IS NOT NULL AND x.crop_id NOT IN (SELECT crop_id FROM crops WHERE crop_id IS NOT NULL)) AS dangling_values
FROM crops_yield_project x
