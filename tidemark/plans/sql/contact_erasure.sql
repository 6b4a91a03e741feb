WITH batch AS (
  SELECT Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t, IsDeleted AS deleted FROM contact_feed
  WHERE coalesce(try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) > (
    SELECT date_trunc('second', max(last_systemmodstamp) - INTERVAL 10 MINUTE) FROM sync_watermarks WHERE sf_object = 'Contact'
  ), NOT EXISTS (SELECT 1 FROM sync_watermarks WHERE sf_object = 'Contact'))
), landed AS (
  SELECT contact_id AS Id, systemmodstamp AS t, coalesce(is_deleted, false) AS deleted FROM stg_contacts s
  WHERE contact_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.Id = s.contact_id)
  UNION ALL SELECT Id, t, deleted FROM batch
), newest AS (
  SELECT Id, max(t) AS t FROM landed GROUP BY Id
)
SELECT l.Id AS contact_id, n.t AS deleted_at, count(*) AS erased_rows, bool_or(NOT l.deleted) AS had_live_version
FROM landed l JOIN newest n ON n.Id = l.Id
GROUP BY l.Id, n.t
HAVING bool_or(l.deleted AND l.t IS NOT DISTINCT FROM n.t)
