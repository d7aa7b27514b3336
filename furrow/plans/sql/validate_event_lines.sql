-- Raw lines breaking basic rules, one row per line and rule.
WITH l AS (
  SELECT line_id, count(*) AS copies, any_value(event_id) AS event_id, any_value(start_date) AS start_date,
         any_value(action_type) AS action_type, any_value(total_yield) AS total_yield,
         bool_or(event_id IS NULL) AS no_event
  FROM event_lines GROUP BY line_id
), r AS (
  SELECT line_id, 'repeated_line' AS reason, copies FROM l WHERE copies > 1
  UNION ALL SELECT line_id, 'missing_cycle', copies FROM l
    WHERE no_event OR NOT EXISTS (SELECT 1 FROM farm_events e WHERE e.event_id = l.event_id)
  UNION ALL SELECT line_id, 'missing_date', copies FROM l WHERE start_date IS NULL
  UNION ALL SELECT line_id, 'missing_action', copies FROM l WHERE action_type IS NULL
  UNION ALL SELECT line_id, 'negative_yield', copies FROM l WHERE total_yield < 0
)
SELECT line_id, reason, copies FROM r
