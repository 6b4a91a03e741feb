WITH mark AS (
  SELECT max(last_systemmodstamp) AS w FROM sync_watermarks WHERE sf_object = 'Opportunity'
), batch AS (
  SELECT Id, IsDeleted AS deleted, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t FROM opportunity_feed
  WHERE (SELECT w FROM mark) IS NULL
     OR try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) > (SELECT date_trunc('second', w - INTERVAL 10 MINUTE) FROM mark)
), landed AS (
  SELECT opportunity_id AS Id, is_deleted AS deleted, systemmodstamp AS t FROM stg_opportunities s
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.Id = s.opportunity_id)
  UNION ALL SELECT * FROM batch
), next_mark AS (
  SELECT coalesce((SELECT max(t) FROM batch), (SELECT w FROM mark), TIMESTAMPTZ '2026-03-14 02:00:00+00') AS w
), state AS (
  SELECT Id, max(t) AS t FROM landed WHERE NOT coalesce(deleted, false) GROUP BY Id
), newest AS (
  SELECT max(t) AS m FROM state
), next_batch AS (
  SELECT Id, IsDeleted AS deleted, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t FROM opportunity_feed_next
  WHERE try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) > (SELECT date_trunc('second', w - INTERVAL 10 MINUTE) FROM next_mark)
), landed_next AS (
  SELECT * FROM landed l WHERE NOT EXISTS (SELECT 1 FROM next_batch b WHERE b.Id = l.Id)
  UNION ALL SELECT * FROM next_batch
), winners AS (
  SELECT Id, max(t) AS t FROM landed_next
  WHERE NOT coalesce(deleted, false) AND t >= (SELECT m FROM newest) GROUP BY Id
)
SELECT DISTINCT n.Id, n.t AS change_time, coalesce(w.t, s.t) AS state_stamp
FROM next_batch n LEFT JOIN winners w ON w.Id = n.Id LEFT JOIN state s ON s.Id = n.Id
WHERE NOT n.deleted AND n.t <= (SELECT w FROM next_mark) AND n.t < (SELECT m FROM newest)
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.Id = n.Id AND l.t = n.t)
