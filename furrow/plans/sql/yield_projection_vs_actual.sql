-- Each crop's latest yield projection per season against the harvest recorded that year.
WITH harvest AS (
  SELECT DISTINCT l.line_id, l.event_id, l.start_date, l.total_yield
  FROM event_lines l WHERE l.is_active = 1 AND l.action_type = 'HARVESTING'
), hc AS (
  SELECT h.*, c.crop FROM harvest h
  LEFT JOIN farm_events e ON e.event_id = h.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
), p AS (
  SELECT crop_id, season_year, projections, projected_yield FROM (
    SELECT crop_id, season_year, projected_yield, count(*) OVER (PARTITION BY crop_id, season_year) AS projections,
           row_number() OVER (PARTITION BY crop_id, season_year ORDER BY created_at DESC NULLS LAST, project_id DESC) AS rn
    FROM crops_yield_project WHERE crop_id IS NOT NULL AND season_year IS NOT NULL) WHERE rn = 1
), a AS (
  SELECT e.crop_id, year(h.start_date) AS season_year, CAST(sum(h.total_yield) AS DECIMAL(28,2)) AS actual_yield
  FROM harvest h JOIN farm_events e ON e.event_id = h.event_id GROUP BY ALL
)
SELECT p.crop_id, CAST(p.season_year AS INT) AS season_year, p.projections, p.projected_yield, a.actual_yield,
       CASE WHEN p.projected_yield IS NULL OR p.projected_yield = 0 OR a.actual_yield IS NULL THEN NULL
            ELSE CAST(a.actual_yield AS DOUBLE) / CAST(p.projected_yield AS DOUBLE) END AS ratio
FROM p LEFT JOIN a ON a.crop_id = p.crop_id AND a.season_year = p.season_year
