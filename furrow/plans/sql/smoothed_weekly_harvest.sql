-- Exponentially smoothed weekly harvest per crop over a dense series of weeks.
WITH RECURSIVE harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), w AS (
  SELECT crop, CAST(date_trunc('week', start_date) AS DATE) AS week_start, sum(coalesce(total_yield, 0)) AS y
  FROM hc WHERE start_date IS NOT NULL GROUP BY ALL
), bounds AS (
  SELECT crop, min(week_start) AS first, max(week_start) AS last FROM w GROUP BY crop
), series AS (
  SELECT b.crop, CAST(g.d AS DATE) AS week_start, row_number() OVER (PARTITION BY b.crop ORDER BY g.d) AS i
  FROM bounds b, generate_series(CAST(b.first AS TIMESTAMP), CAST(b.last AS TIMESTAMP), INTERVAL 7 DAY) AS g(d)
), dense AS (
  SELECT s.crop, s.week_start, s.i, CAST(coalesce(w.y, 0) AS DECIMAL(28,2)) AS total_yield
  FROM series s LEFT JOIN w ON w.crop IS NOT DISTINCT FROM s.crop AND w.week_start = s.week_start
), smooth AS (
  SELECT crop, week_start, i, total_yield, CAST(total_yield AS DOUBLE) AS smoothed FROM dense WHERE i = 1
  UNION ALL
  SELECT d.crop, d.week_start, d.i, d.total_yield, 0.3 * CAST(d.total_yield AS DOUBLE) + 0.7 * s.smoothed
  FROM smooth s JOIN dense d ON d.crop IS NOT DISTINCT FROM s.crop AND d.i = s.i + 1
)
SELECT crop, week_start, total_yield, smoothed FROM smooth
