WITH marks AS (
  SELECT sf_object, last_systemmodstamp,
         CAST(date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS TIMESTAMPTZ) AS b
  FROM sync_watermarks
), changes AS (
  SELECT 'Account' AS sf_object, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t FROM account_feed
  UNION ALL SELECT 'Contact', try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) FROM contact_feed
  UNION ALL SELECT 'Opportunity', try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) FROM opportunity_feed
), loaded AS (
  SELECT o.sf_object,
         coalesce(max(c.t), m.last_systemmodstamp, TIMESTAMPTZ '2026-03-14 02:00:00+00') AS last_systemmodstamp
  FROM (VALUES ('Account'), ('Contact'), ('Opportunity')) AS o(sf_object)
  LEFT JOIN marks m ON m.sf_object = o.sf_object
  LEFT JOIN changes c ON c.sf_object = o.sf_object AND (m.b IS NULL OR c.t > m.b)
  GROUP BY o.sf_object, m.last_systemmodstamp
)
SELECT sf_object, last_systemmodstamp, TIMESTAMPTZ '2026-03-14 02:00:00+00' AS updated_at FROM loaded
UNION ALL
SELECT sf_object, last_systemmodstamp, updated_at FROM sync_watermarks
WHERE sf_object NOT IN ('Account', 'Contact', 'Opportunity')
