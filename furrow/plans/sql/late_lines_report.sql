-- Lines keyed late or ahead of the day they describe, per month keyed.
WITH l AS (
  SELECT DISTINCT line_id, start_date, recorded_at FROM event_lines WHERE recorded_at IS NOT NULL AND start_date IS NOT NULL
), x AS (SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS month_start, CAST(CAST(recorded_at AS DATE) - start_date AS INT) AS lag FROM l)
SELECT month_start, count(*) AS lines, count(*) FILTER (WHERE lag >= 30) AS late_lines,
       count(*) FILTER (WHERE lag < 0) AS early_lines, max(lag) AS max_lag_days
FROM x GROUP BY month_start
