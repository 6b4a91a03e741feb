WITH objects AS (
  SELECT * FROM (VALUES ('Account'), ('Contact'), ('Opportunity')) AS o(sf_object)
), marks AS (
  SELECT o.sf_object, w.last_systemmodstamp AS current_watermark,
         CAST(date_trunc('second', w.last_systemmodstamp - INTERVAL 10 MINUTE) AS TIMESTAMPTZ) AS b
  FROM objects o LEFT JOIN sync_watermarks w ON w.sf_object = o.sf_object
), changes AS (
  SELECT 'Account' AS sf_object, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t FROM account_feed
  UNION ALL SELECT 'Contact', try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) FROM contact_feed
  UNION ALL SELECT 'Opportunity', try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) FROM opportunity_feed
), stats AS (
  SELECT m.sf_object, m.current_watermark, max(c.t) AS batch_max
  FROM marks m
  LEFT JOIN changes c ON c.sf_object = m.sf_object AND (m.b IS NULL OR c.t > m.b)
  GROUP BY m.sf_object, m.current_watermark
)
SELECT sf_object, current_watermark, batch_max,
       coalesce(greatest(batch_max, current_watermark), TIMESTAMPTZ '2026-03-14 02:00:00+00') AS next_watermark
FROM stats
