-- Yearly harvest of each existing partition against its area.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
)
SELECT m.id AS partition_id, CAST(year(h.start_date) AS INT) AS year, b.block_name || ' ' || m.partition_name AS block_label,
       m.area, CAST(sum(h.total_yield) AS DECIMAL(28,2)) AS total_yield,
       CASE WHEN m.area IS NULL OR m.area = 0 OR sum(h.total_yield) IS NULL THEN NULL
            ELSE CAST(sum(h.total_yield) AS DOUBLE) / CAST(m.area AS DOUBLE) END AS yield_per_area
FROM harvest h
JOIN farm_events e ON e.event_id = h.event_id
JOIN company_map m ON m.id = e.partition_id
LEFT JOIN farm_blocks b ON b.block_id = m.block_id
GROUP BY m.id, year(h.start_date), b.block_name, m.partition_name, m.area
