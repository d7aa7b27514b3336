-- Every stored action spelling with its counts, normalised form and standing.
SELECT action_type, count(*) AS rows, count(*) FILTER (WHERE is_active = 1) AS live_rows,
       upper(trim(action_type)) AS normalized,
       coalesce(action_type IN ('NURSERY', 'PLANTING', 'HARVESTING', 'UPROOTING'), false) AS is_standard
FROM event_lines GROUP BY action_type
