-- Calendar cells that changed in the week before the report date.
WITH versions AS (
  SELECT DISTINCT v.version, l.line_id, l.event_id, l.start_date, l.action_type, l.total_yield
  FROM event_lines l, (VALUES ('new', CAST(${as_of} AS TIMESTAMP)), ('old', CAST(${as_of} AS TIMESTAMP) - INTERVAL 7 DAY)) AS v(version, midnight)
  WHERE (l.recorded_at IS NULL OR l.recorded_at < v.midnight)
    AND l.is_active = 1 AND l.start_date >= CAST(date_trunc('year', ${as_of}) AS DATE) AND l.action_type <> 'NURSERY'
), weekly AS (
  SELECT l.version, b.block_name || ' ' || m.partition_name AS block_label, m.area, c.crop, c.color_code, l.action_type,
         year(l.start_date) AS year, month(l.start_date) AS month,
         CASE WHEN month(l.start_date) = 1 AND weekofyear(l.start_date) >= 52 THEN 0
              WHEN month(l.start_date) = 12 AND weekofyear(l.start_date) = 1 THEN 53
              ELSE weekofyear(l.start_date) END AS week,
         CAST(sum(l.total_yield) AS DECIMAL(28,2)) AS total_yield
  FROM versions l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  GROUP BY ALL
), cells AS (
  SELECT version, block_label, year, week,
         CASE action_type WHEN 'PLANTING' THEN 'P-' || coalesce(substr(crop, 1, 1), '')
                          WHEN 'UPROOTING' THEN 'U-' || coalesce(substr(crop, 1, 1), '')
                          WHEN 'HARVESTING' THEN CAST(total_yield AS VARCHAR) END AS value,
         coalesce(replace(nullif(color_code, ''), '#', ''), 'E0E0E0') AS fill_hex
  FROM weekly
  WHERE week BETWEEN 1 AND weekofyear(make_date(year, 12, 28))
  QUALIFY row_number() OVER (
    PARTITION BY version, block_label, year, week
    ORDER BY area DESC NULLS LAST, crop DESC NULLS LAST, color_code DESC NULLS LAST, action_type DESC, month DESC) = 1
), paired AS (
  SELECT coalesce(n.block_label, o.block_label) AS block_label, CAST(coalesce(n.year, o.year) AS INT) AS year,
         CAST(coalesce(n.week, o.week) AS INT) AS week, o.value AS old_value, n.value AS new_value,
         coalesce(o.fill_hex, 'E0E0E0') AS old_fill_hex, coalesce(n.fill_hex, 'E0E0E0') AS new_fill_hex
  FROM (FROM cells WHERE version = 'new') n
  FULL JOIN (FROM cells WHERE version = 'old') o
    ON n.block_label IS NOT DISTINCT FROM o.block_label AND n.year = o.year AND n.week = o.week
)
SELECT * FROM paired WHERE old_value IS DISTINCT FROM new_value OR old_fill_hex <> new_fill_hex
