-- Crop names whose rows disagree on display colour, with the colour the legend lookup picks.
WITH r AS (
  SELECT CASE WHEN crop = '' THEN 'N/A' ELSE crop END AS crop, crop_id, color_code,
         nullif(upper(replace(color_code, '#', '')), '') AS colour
  FROM crops WHERE crop IS NOT NULL
)
SELECT crop, count(DISTINCT colour) + max(CASE WHEN colour IS NULL THEN 1 ELSE 0 END) AS colours,
       coalesce(replace(nullif(arg_max_null(color_code, crop_id), ''), '#', ''), 'E0E0E0') AS chosen_fill_hex
FROM r GROUP BY crop
HAVING count(DISTINCT colour) + max(CASE WHEN colour IS NULL THEN 1 ELSE 0 END) > 1
