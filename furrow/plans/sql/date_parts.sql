-- Calendar and display forms of every distinct activity date.
SELECT start_date, CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS week, CAST(year(start_date) AS INT) AS year,
       CAST(weekofyear(start_date) AS INT) AS iso_week, monthname(start_date) AS month_name,
       strftime(start_date, '%d %b %Y') AS display_date,
       CAST(CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS VARCHAR) || '-' || CAST(year(start_date) AS VARCHAR) AS week_year_label,
       'Wk ' || CAST(CAST(CASE WHEN month(start_date) = 1 AND weekofyear(start_date) >= 52 THEN 0 WHEN month(start_date) = 12 AND weekofyear(start_date) = 1 THEN 53 ELSE weekofyear(start_date) END AS INT) AS VARCHAR) AS week_header,
       CAST(date_trunc('week', start_date) AS DATE) AS iso_monday
FROM (SELECT DISTINCT start_date FROM event_lines WHERE start_date IS NOT NULL)
