-- Live plantings from seven days before the report date on, with land readiness.
WITH plantings AS (
  SELECT l.event_id, l.start_date, lp.ready_for_planting,
         b.block_name || ' ' || m.partition_name AS block_label, c.crop
  FROM event_lines l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  LEFT JOIN land_prep_batches lp ON lp.event_id = l.event_id
  WHERE l.is_active = 1 AND l.action_type = 'PLANTING'
    AND l.start_date >= ${as_of} - INTERVAL 7 DAY
  GROUP BY ALL
), report AS (
  SELECT event_id, start_date, ready_for_planting, block_label, crop,
         strftime(start_date, '%d %b %Y') AS planting_date,
         CAST(CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS VARCHAR) || '-' || CAST(year(start_date) AS VARCHAR) AS planting_week_year,
         CASE WHEN ready_for_planting = 1 THEN 'Cleared' ELSE 'Not Cleared' END AS status
  FROM plantings
)
SELECT block_label, crop, planting_date, planting_week_year, status FROM report
ORDER BY start_date
