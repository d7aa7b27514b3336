-- Share of each calendar year a partition was occupied by some crop cycle (days enumerated).
WITH spans AS (
  SELECT e.partition_id, e.event_id, min(l.start_date) AS s, max(l.start_date) AS t
  FROM farm_events e JOIN event_lines l ON l.event_id = e.event_id
  WHERE e.partition_id IS NOT NULL AND l.is_active = 1 AND l.start_date IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT DISTINCT partition_id, CAST(g.d AS DATE) AS d
  FROM spans, generate_series(CAST(s AS TIMESTAMP), CAST(t AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
)
SELECT partition_id, CAST(year(d) AS INT) AS year, CAST(count(*) AS INT) AS occupied_days,
       CAST(dayofyear(make_date(year(d), 12, 31)) AS INT) AS days_in_year,
       count(*) / dayofyear(make_date(year(d), 12, 31)) AS utilization
FROM days GROUP BY partition_id, year(d)
