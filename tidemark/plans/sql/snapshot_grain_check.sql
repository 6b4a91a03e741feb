SELECT opportunity_id, snapshot_date, count(*) AS record_count
FROM opportunity_snapshots
GROUP BY opportunity_id, snapshot_date
HAVING count(*) > 1
