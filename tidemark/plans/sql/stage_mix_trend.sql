SELECT snapshot_date, stage_name, count(*) AS opportunity_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM history
GROUP BY snapshot_date, stage_name
