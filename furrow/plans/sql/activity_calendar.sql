-- The dense partition-by-week activity calendar.
WITH calendar_lines AS (
  SELECT DISTINCT line_id, event_id, start_date, action_type, total_yield
  FROM event_lines
  WHERE is_active = 1
    AND start_date >= CAST(date_trunc('year', ${as_of}) AS DATE)
    AND action_type IS NOT NULL AND action_type <> 'NURSERY'
), weekly AS (
  SELECT b.block_name || ' ' || m.partition_name AS block_label, m.area, c.crop, c.color_code, l.action_type,
         CAST(year(l.start_date) AS INT) AS year,
         CAST(CASE WHEN month(l.start_date) = 1 AND weekofyear(l.start_date) >= 52 THEN 0 WHEN month(l.start_date) = 12 AND weekofyear(l.start_date) = 1 THEN 53 ELSE weekofyear(l.start_date) END AS INT) AS week,
         month(l.start_date) AS month,
         monthname(l.start_date) AS month_name,
         CAST(SUM(l.total_yield) AS DECIMAL(28,2)) AS total_yield
  FROM calendar_lines l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN company_map m ON m.id = e.partition_id
  LEFT JOIN farm_blocks b ON b.block_id = m.block_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY block_label, year, week
           ORDER BY area DESC NULLS LAST, crop DESC NULLS LAST, color_code DESC NULLS LAST,
                    action_type DESC NULLS LAST, month DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY block_label, year, week) AS groups_in_cell
  FROM weekly
), areas AS (
  SELECT block_label, area FROM (
    SELECT block_label, area,
           row_number() OVER (PARTITION BY block_label ORDER BY year, week, area ASC NULLS FIRST) AS rn
    FROM weekly) WHERE rn = 1
), years AS (
  SELECT DISTINCT year, CAST(weekofyear(make_date(year, 12, 28)) AS INT) AS weeks_in_year FROM weekly
), spine AS (
  SELECT y.year, CAST(g.week AS INT) AS week
  FROM years y, generate_series(1, 53) AS g(week)
  WHERE g.week <= y.weeks_in_year
), calendar AS (
  SELECT a.block_label, a.area, s.year, s.week,
         CASE WHEN r.action_type = 'PLANTING' THEN 'P-' || coalesce(substr(r.crop, 1, 1), '')
              WHEN r.action_type = 'UPROOTING' THEN 'U-' || coalesce(substr(r.crop, 1, 1), '') END AS cell_text,
         CASE WHEN r.action_type = 'HARVESTING' THEN r.total_yield END AS cell_yield,
         coalesce(replace(nullif(r.color_code, ''), '#', ''), 'E0E0E0') AS fill_hex
  FROM areas a CROSS JOIN spine s
  LEFT JOIN ranked r ON r.rn = 1 AND r.block_label IS NOT DISTINCT FROM a.block_label
                     AND r.year = s.year AND r.week = s.week
), totals AS (
  SELECT s.year, s.week, CAST(coalesce(sum(c.cell_yield), 0) AS DECIMAL(28,2)) AS total_yield
  FROM spine s LEFT JOIN calendar c ON c.year = s.year AND c.week = s.week
  GROUP BY s.year, s.week
)
SELECT block_label, area, year, week, cell_text, CAST(cell_yield AS DECIMAL(28,2)) AS cell_yield, fill_hex,
       cell_text IS NOT NULL AS emphasis
FROM calendar
