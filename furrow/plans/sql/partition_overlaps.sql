-- Partitions booked for several crop cycles at once (pairs counted by brute force).
WITH spans AS (
  SELECT e.partition_id, e.event_id, min(l.start_date) AS s, max(l.start_date) AS t
  FROM farm_events e JOIN event_lines l ON l.event_id = e.event_id
  WHERE e.partition_id IS NOT NULL AND l.is_active = 1 AND l.start_date IS NOT NULL
  GROUP BY ALL
), pairs AS (
  SELECT a.partition_id, count(*) AS n FROM spans a JOIN spans b
    ON a.partition_id = b.partition_id AND a.event_id < b.event_id AND a.s <= b.t AND b.s <= a.t
  GROUP BY a.partition_id
), days AS (
  SELECT partition_id, CAST(g.d AS DATE) AS d, count(*) AS n
  FROM spans, generate_series(CAST(s AS TIMESTAMP), CAST(t AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  GROUP BY ALL
), peak AS (SELECT partition_id, max(n) AS m FROM days GROUP BY partition_id)
SELECT c.partition_id, c.cycles, coalesce(pairs.n, 0) AS overlap_pairs, peak.m AS max_concurrent
FROM (SELECT partition_id, count(*) AS cycles FROM spans GROUP BY partition_id) c
LEFT JOIN pairs ON pairs.partition_id = c.partition_id
LEFT JOIN peak ON peak.partition_id = c.partition_id
