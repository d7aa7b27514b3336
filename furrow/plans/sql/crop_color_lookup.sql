-- One display colour per crop name over the whole crop list.
SELECT CASE WHEN crop = '' THEN 'N/A' ELSE crop END AS crop,
       coalesce(replace(nullif(arg_max_null(color_code, crop_id), ''), '#', ''), 'E0E0E0') AS fill_hex,
       count(*) AS crop_ids
FROM crops WHERE crop IS NOT NULL
GROUP BY 1
