-- Partitions, unnamed partitions, area and names shared within each block.
WITH names AS (
  SELECT block_id, partition_name, count(*) AS n FROM company_map WHERE partition_name IS NOT NULL GROUP BY ALL
)
SELECT b.block_id, b.block_name,
       (SELECT count(*) FROM company_map m WHERE m.block_id = b.block_id) AS partitions,
       (SELECT count(*) FROM company_map m WHERE m.block_id = b.block_id AND (m.partition_name IS NULL OR trim(m.partition_name) = '')) AS unnamed_partitions,
       (SELECT CAST(sum(area) AS DECIMAL(28,2)) FROM company_map m WHERE m.block_id = b.block_id) AS total_area,
       (SELECT count(*) FROM names n WHERE n.block_id = b.block_id AND n.n > 1) AS shared_names
FROM farm_blocks b
