-- The legend extraction statement: crop and colour of every live line with a known crop.
SELECT crops.crop, crops.color_code
FROM event_lines
LEFT JOIN farm_events ON farm_events.event_id = event_lines.event_id
LEFT JOIN crops ON crops.crop_id = farm_events.crop_id
WHERE event_lines.is_active = 1 AND crops.crop IS NOT NULL
