-- Rows read and rows with a NULL first column, per source table.
SELECT 'event_lines' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE line_id IS NULL) AS null_first_column FROM event_lines
UNION ALL
SELECT 'farm_events' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE event_id IS NULL) AS null_first_column FROM farm_events
UNION ALL
SELECT 'company_map' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_first_column FROM company_map
UNION ALL
SELECT 'farm_blocks' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE block_id IS NULL) AS null_first_column FROM farm_blocks
UNION ALL
SELECT 'crops' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE crop_id IS NULL) AS null_first_column FROM crops
UNION ALL
SELECT 'crops_yield_project' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE project_id IS NULL) AS null_first_column FROM crops_yield_project
UNION ALL
SELECT 'land_prep_batches' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE batch_id IS NULL) AS null_first_column FROM land_prep_batches
