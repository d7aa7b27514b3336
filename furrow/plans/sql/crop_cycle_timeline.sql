-- Milestones of each crop cycle with live lines.
WITH live AS (SELECT DISTINCT * FROM event_lines WHERE is_active = 1), t AS (
  SELECT event_id,
         min(start_date) FILTER (WHERE action_type = 'NURSERY') AS nursery_date,
         min(start_date) FILTER (WHERE action_type = 'PLANTING') AS planting_date,
         min(start_date) FILTER (WHERE action_type = 'HARVESTING') AS first_harvest,
         max(start_date) FILTER (WHERE action_type = 'HARVESTING') AS last_harvest,
         max(start_date) FILTER (WHERE action_type = 'UPROOTING') AS uprooting_date,
         CAST(sum(total_yield) FILTER (WHERE action_type = 'HARVESTING') AS DECIMAL(28,2)) AS harvest_yield,
         count(*) AS line_count
  FROM live WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT t.event_id, c.crop, nursery_date, planting_date, first_harvest, last_harvest, uprooting_date,
       CAST(first_harvest - planting_date AS INT) AS days_to_first_harvest, harvest_yield, line_count
FROM t LEFT JOIN farm_events e ON e.event_id = t.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
