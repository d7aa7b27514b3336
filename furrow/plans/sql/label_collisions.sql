-- Partition labels shared by several partitions.
SELECT b.block_name || ' ' || m.partition_name AS block_label, count(*) AS partitions,
       count(DISTINCT m.block_id) AS blocks, count(DISTINCT m.area) AS distinct_areas
FROM company_map m JOIN farm_blocks b ON b.block_id = m.block_id
WHERE b.block_name IS NOT NULL AND m.partition_name IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
