-- Each crop name used by a live line, with the colour of its highest used crop id.
WITH used AS (
  SELECT CASE WHEN c.crop = '' THEN 'N/A' ELSE c.crop END AS crop, c.crop_id, c.color_code
  FROM event_lines l
  LEFT JOIN farm_events e ON e.event_id = l.event_id
  LEFT JOIN crops c ON c.crop_id = e.crop_id
  WHERE l.is_active = 1 AND c.crop IS NOT NULL
)
SELECT crop, coalesce(replace(nullif(arg_max_null(color_code, crop_id), ''), '#', ''), 'E0E0E0') AS fill_hex
FROM used GROUP BY crop ORDER BY crop
