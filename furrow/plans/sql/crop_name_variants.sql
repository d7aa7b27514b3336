-- Crop names that differ only in case, spacing or Unicode form.
WITH k AS (
  SELECT crop, lower(regexp_replace(trim(nfc_normalize(crop)), '\s+', ' ', 'g')) AS name_key FROM crops WHERE crop IS NOT NULL
)
SELECT name_key, count(DISTINCT crop) AS spellings, count(*) AS crop_ids FROM k GROUP BY name_key
HAVING count(DISTINCT crop) > 1 OR count(*) > 1
