-- The standard action that each other spelling is nearest to, compared with all four.
WITH l AS (
  SELECT DISTINCT line_id, action_type, total_yield, coalesce(is_active = 1, false) AS live FROM event_lines
  WHERE action_type NOT IN ('NURSERY', 'PLANTING', 'HARVESTING', 'UPROOTING')
), a AS (
  SELECT action_type, upper(trim(action_type, chr(9) || chr(10) || chr(13) || ' ')) AS compared, count(*) FILTER (WHERE live) AS live_lines,
         CAST(sum(total_yield) FILTER (WHERE live) AS DECIMAL(28,2)) AS live_yield
  FROM l GROUP BY action_type
), f AS (
  SELECT action_type, s.name, levenshtein(compared, s.name) AS edits
  FROM a CROSS JOIN (VALUES ('NURSERY'), ('PLANTING'), ('HARVESTING'), ('UPROOTING')) s(name)
  WHERE levenshtein(compared, s.name) * 10 <= length(s.name) * 3
  QUALIFY row_number() OVER (PARTITION BY action_type ORDER BY levenshtein(compared, s.name), s.name) = 1
)
SELECT a.action_type, f.name AS standard_action, CAST(f.edits AS INT) AS edits, a.live_lines, a.live_yield
FROM a LEFT JOIN f ON f.action_type = a.action_type
