WITH exported AS (
  SELECT 'Account' AS sf_object, Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t FROM account_feed
  UNION ALL SELECT 'Contact', Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) FROM contact_feed
  UNION ALL SELECT 'Opportunity', Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) FROM opportunity_feed
), batch AS (
  SELECT e.* FROM exported e LEFT JOIN sync_watermarks w USING (sf_object)
  WHERE w.last_systemmodstamp IS NULL OR e.t > date_trunc('second', w.last_systemmodstamp - INTERVAL 10 MINUTE)
), raw AS (
  SELECT 'Account' AS sf_object, account_id AS Id, systemmodstamp AS t FROM stg_accounts
  UNION ALL SELECT 'Contact', contact_id, systemmodstamp FROM stg_contacts
  UNION ALL SELECT 'Opportunity', opportunity_id, systemmodstamp FROM stg_opportunities
), landed AS (
  SELECT sf_object, Id, max(t) AS t FROM (
    SELECT * FROM raw r WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.sf_object = r.sf_object AND b.Id = r.Id)
    UNION ALL SELECT * FROM batch
  ) GROUP BY ALL
), offered AS (
  SELECT sf_object, Id, max(t) AS t FROM exported GROUP BY ALL
)
SELECT sf_object, o.Id AS record_id, l.t AS landed_stamp, o.t AS recovered_stamp
FROM offered o LEFT JOIN landed l USING (sf_object, Id)
WHERE o.t IS NOT NULL AND (l.t IS NULL OR l.t < o.t)
