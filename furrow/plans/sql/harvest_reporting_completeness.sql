-- Harvest lines of each week known after each number of weeks.
WITH harvest AS (
  SELECT DISTINCT line_id, start_date, recorded_at, total_yield FROM event_lines
  WHERE is_active = 1 AND action_type = 'HARVESTING' AND start_date IS NOT NULL AND recorded_at IS NOT NULL
), lagged AS (
  SELECT CAST(date_trunc('week', start_date) AS DATE) AS week_start, coalesce(total_yield, 0) AS y,
         greatest(0, CAST((CAST(date_trunc('week', recorded_at) AS DATE) - CAST(date_trunc('week', start_date) AS DATE)) / 7 AS INT)) AS lag_weeks
  FROM harvest
), lags AS (SELECT week_start, lag_weeks, count(*) AS new_lines FROM lagged GROUP BY ALL)
SELECT a.week_start, a.lag_weeks, a.new_lines, count(*) AS known_lines, CAST(sum(b.y) AS DECIMAL(28,2)) AS known_yield,
       count(*) / (SELECT count(*) FROM lagged w WHERE w.week_start = a.week_start) AS known_share
FROM lags a JOIN lagged b ON b.week_start = a.week_start AND b.lag_weeks <= a.lag_weeks
GROUP BY a.week_start, a.lag_weeks, a.new_lines
