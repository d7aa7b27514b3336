-- Share of plantings still waiting for a first harvest; unfinished cycles leave the count when they end.
WITH l AS (
  SELECT DISTINCT event_id, start_date, action_type FROM event_lines
  WHERE is_active = 1 AND event_id IS NOT NULL AND start_date <= ${as_of}
), p AS (
  SELECT event_id, min(start_date) AS planted FROM l WHERE action_type = 'PLANTING' GROUP BY event_id
), w AS (
  SELECT p.event_id, p.planted,
         min(l.start_date) FILTER (WHERE l.action_type = 'HARVESTING') AS harvest,
         min(l.start_date) FILTER (WHERE l.action_type = 'UPROOTING') AS uprooted
  FROM p JOIN l ON l.event_id = p.event_id AND l.start_date >= p.planted GROUP BY ALL
), d AS (
  SELECT c.crop, CAST(coalesce(harvest, uprooted, ${as_of}) - planted AS INT) AS days, harvest IS NOT NULL AS done
  FROM w LEFT JOIN farm_events e ON e.event_id = w.event_id LEFT JOIN crops c ON c.crop_id = e.crop_id
), r AS (
  SELECT a.crop, a.days, count(*) FILTER (WHERE b.days >= a.days) AS at_risk,
         count(*) FILTER (WHERE b.done AND b.days = a.days) AS harvested
  FROM (SELECT DISTINCT crop, days FROM d WHERE done) a JOIN d b ON a.crop IS NOT DISTINCT FROM b.crop GROUP BY ALL
), s AS (
  SELECT a.crop, a.days, a.at_risk, a.harvested, product(1 - b.harvested / b.at_risk) AS share_waiting
  FROM r a JOIN r b ON a.crop IS NOT DISTINCT FROM b.crop AND b.days <= a.days GROUP BY ALL
)
SELECT *, CAST(min(days) FILTER (WHERE share_waiting <= 0.5 + 1e-9) OVER (PARTITION BY crop) AS INT) AS median_days FROM s
