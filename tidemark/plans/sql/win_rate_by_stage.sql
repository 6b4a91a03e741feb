SELECT p.stage_name, count(*) AS closed_count,
       count(*) FILTER (WHERE f.is_won = true) AS won_count,
       CAST(count(*) FILTER (WHERE f.is_won = true) AS DOUBLE) / count(*) AS win_rate
FROM (
  SELECT DISTINCT opportunity_id, stage_name FROM opportunity_snapshots
  WHERE opportunity_id IS NOT NULL AND stage_name IS NOT NULL
) p JOIN fct_opportunities f ON p.opportunity_id = f.opportunity_id
WHERE f.is_closed = true
GROUP BY p.stage_name
