-- Each crop's yearly harvest in twelve monthly columns plus a year total.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), t AS (
  SELECT crop, CAST(year(start_date) AS INT) AS year, month(start_date) AS month, coalesce(total_yield, 0) AS y
  FROM hc WHERE start_date IS NOT NULL
)
SELECT crop, year,
       CAST(coalesce(sum(y) FILTER (WHERE month = 1), 0) AS DECIMAL(28,2)) AS m01,
       CAST(coalesce(sum(y) FILTER (WHERE month = 2), 0) AS DECIMAL(28,2)) AS m02,
       CAST(coalesce(sum(y) FILTER (WHERE month = 3), 0) AS DECIMAL(28,2)) AS m03,
       CAST(coalesce(sum(y) FILTER (WHERE month = 4), 0) AS DECIMAL(28,2)) AS m04,
       CAST(coalesce(sum(y) FILTER (WHERE month = 5), 0) AS DECIMAL(28,2)) AS m05,
       CAST(coalesce(sum(y) FILTER (WHERE month = 6), 0) AS DECIMAL(28,2)) AS m06,
       CAST(coalesce(sum(y) FILTER (WHERE month = 7), 0) AS DECIMAL(28,2)) AS m07,
       CAST(coalesce(sum(y) FILTER (WHERE month = 8), 0) AS DECIMAL(28,2)) AS m08,
       CAST(coalesce(sum(y) FILTER (WHERE month = 9), 0) AS DECIMAL(28,2)) AS m09,
       CAST(coalesce(sum(y) FILTER (WHERE month = 10), 0) AS DECIMAL(28,2)) AS m10,
       CAST(coalesce(sum(y) FILTER (WHERE month = 11), 0) AS DECIMAL(28,2)) AS m11,
       CAST(coalesce(sum(y) FILTER (WHERE month = 12), 0) AS DECIMAL(28,2)) AS m12,
       CAST(sum(y) AS DECIMAL(28,2)) AS year_total
FROM t GROUP BY crop, year
