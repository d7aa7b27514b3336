-- Crop cycles per partition in planting order, with the preceding cycle's crop.
WITH p AS (
  SELECT e.partition_id, e.event_id, e.crop_id, min(l.start_date) AS planted_on
  FROM farm_events e JOIN event_lines l ON l.event_id = e.event_id
  WHERE e.partition_id IS NOT NULL AND l.is_active = 1 AND l.action_type = 'PLANTING' AND l.start_date IS NOT NULL
  GROUP BY ALL
), named AS (SELECT p.*, c.crop FROM p LEFT JOIN crops c ON c.crop_id = p.crop_id)
SELECT partition_id, event_id, crop, planted_on,
       CAST(row_number() OVER w AS INT) AS seq,
       lag(crop) OVER w AS previous_crop,
       CAST(planted_on - lag(planted_on) OVER w AS INT) AS days_since_previous
FROM named WINDOW w AS (PARTITION BY partition_id ORDER BY planted_on, event_id)
