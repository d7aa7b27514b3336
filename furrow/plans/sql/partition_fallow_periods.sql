-- Free days between a partition's cycles, found day by day.
WITH spans AS (
  SELECT e.partition_id, e.event_id, min(l.start_date) AS s, max(l.start_date) AS t
  FROM farm_events e JOIN event_lines l ON l.event_id = e.event_id
  WHERE e.partition_id IS NOT NULL AND l.is_active = 1 AND l.start_date IS NOT NULL GROUP BY ALL
), used AS (
  SELECT DISTINCT partition_id, CAST(g.d AS DATE) AS d
  FROM spans, generate_series(CAST(s AS TIMESTAMP), CAST(t AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
), gaps AS (SELECT partition_id, lag(d) OVER (PARTITION BY partition_id ORDER BY d) AS before, d FROM used)
SELECT g.partition_id, b.block_name || ' ' || m.partition_name AS block_label, CAST(before + 1 AS DATE) AS free_from, CAST(d - 1 AS DATE) AS free_to,
       CAST(d - before - 1 AS INT) AS free_days
FROM gaps g LEFT JOIN company_map m ON m.id = g.partition_id LEFT JOIN farm_blocks b ON b.block_id = m.block_id
WHERE d - before > 1
