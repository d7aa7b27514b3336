-- Each preparation batch with the newest survey of its cycle on its day or before.
WITH s AS (
  SELECT b.event_id, b.prepared_on, s.* EXCLUDE (event_id) FROM (SELECT DISTINCT event_id, prepared_on FROM land_prep_batches) b
  JOIN land_surveys s ON s.event_id = b.event_id AND s.surveyed_on <= b.prepared_on
  QUALIFY row_number() OVER (PARTITION BY b.event_id, b.prepared_on ORDER BY s.surveyed_on DESC, s.survey_id DESC) = 1
)
SELECT b.batch_id, b.event_id, b.prepared_on, b.ready_for_planting, s.survey_id, s.surveyed_on,
       CAST(b.prepared_on - s.surveyed_on AS INT) AS survey_age_days, s.weed_cover, s.soil_moisture, s.ground
FROM land_prep_batches b LEFT JOIN s ON s.event_id = b.event_id AND s.prepared_on = b.prepared_on
