-- Cycles of one crop on one partition planted at most seven days apart.
WITH planted AS (
  SELECT event_id, min(start_date) AS planted_on FROM event_lines
  WHERE is_active = 1 AND action_type = 'PLANTING' AND start_date IS NOT NULL GROUP BY event_id
), cycles AS (
  SELECT event_id, partition_id, crop_id, planted_on FROM farm_events JOIN planted USING (event_id)
)
SELECT a.event_id, b.event_id AS other_event_id, a.partition_id, a.crop_id, CAST(abs(a.planted_on - b.planted_on) AS INT) AS days_apart
FROM cycles a JOIN cycles b ON a.partition_id = b.partition_id AND a.crop_id = b.crop_id AND a.event_id < b.event_id
WHERE abs(a.planted_on - b.planted_on) <= 7
