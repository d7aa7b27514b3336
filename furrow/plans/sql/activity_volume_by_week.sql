-- Live field work per ISO week and raw action.
WITH live AS (SELECT DISTINCT * FROM event_lines WHERE is_active = 1)
SELECT CAST(date_trunc('week', start_date) AS DATE) AS week_start, action_type, count(*) AS lines,
       count(DISTINCT event_id) AS cycles, CAST(sum(total_yield) AS DECIMAL(28,2)) AS total_yield
FROM live WHERE start_date IS NOT NULL GROUP BY ALL
