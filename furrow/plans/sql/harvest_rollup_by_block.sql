-- Yearly harvest per partition label, per block and for the whole farm.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), placed AS (
  SELECT CAST(year(h.start_date) AS INT) AS year, b.block_id, b.block_name || ' ' || m.partition_name AS block_label,
         coalesce(h.total_yield, 0) AS y
  FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  WHERE h.start_date IS NOT NULL
)
SELECT year, 'label' AS level, block_id, block_label, count(*) AS harvest_lines, CAST(sum(y) AS DECIMAL(28,2)) AS total_yield
FROM placed GROUP BY year, block_id, block_label
UNION ALL
SELECT year, 'block', block_id, NULL, count(*), CAST(sum(y) AS DECIMAL(28,2)) FROM placed GROUP BY year, block_id
UNION ALL
SELECT year, 'farm', NULL, NULL, count(*), CAST(sum(y) AS DECIMAL(28,2)) FROM placed GROUP BY year
