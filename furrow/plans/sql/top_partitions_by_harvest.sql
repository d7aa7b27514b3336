-- The ten partition labels with the largest harvest in each calendar year.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), per_label AS (
  SELECT CAST(year(h.start_date) AS INT) AS year, b.block_name || ' ' || m.partition_name AS block_label,
         CAST(sum(coalesce(h.total_yield, 0)) AS DECIMAL(28,2)) AS total_yield
  FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  WHERE h.start_date IS NOT NULL AND b.block_name || ' ' || m.partition_name IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_yield DESC, block_label COLLATE C ASC) AS rank
  FROM per_label
)
SELECT year, CAST(rank AS INT) AS rank, block_label, total_yield FROM ranked WHERE rank <= 10
