-- The land-preparation report for every Monday from 2026-01-05 to 2026-06-29.
WITH dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(TIMESTAMP '2026-01-05', TIMESTAMP '2026-06-29', INTERVAL 7 DAY) AS g(d)
), plantings AS (
  SELECT l.event_id, l.start_date, lp.ready_for_planting,
         b.block_name || ' ' || m.partition_name AS block_label, c.crop
  FROM event_lines l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  LEFT JOIN land_prep_batches lp ON lp.event_id = l.event_id
  WHERE l.is_active = 1 AND l.action_type = 'PLANTING'
  GROUP BY ALL
)
SELECT d.as_of, p.block_label, p.crop, strftime(p.start_date, '%d %b %Y') AS planting_date,
       CAST(CAST(CASE WHEN month(p.start_date) = 1 AND weekofyear(p.start_date) >= 52 THEN 0 WHEN month(p.start_date) = 12 AND weekofyear(p.start_date) = 1 THEN 53 ELSE weekofyear(p.start_date) END AS INT) AS VARCHAR) || '-' || CAST(year(p.start_date) AS VARCHAR) AS planting_week_year,
       CASE WHEN p.ready_for_planting = 1 THEN 'Cleared' ELSE 'Not Cleared' END AS status
FROM dates d JOIN plantings p ON p.start_date >= d.as_of - INTERVAL 7 DAY
