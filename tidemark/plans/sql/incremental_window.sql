WITH bound AS (
  SELECT CAST(date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS TIMESTAMPTZ) AS b
  FROM sync_watermarks WHERE sf_object = 'Opportunity'
), w AS (
  SELECT Id, SystemModstamp, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS change_time
  FROM opportunity_feed
)
SELECT Id, SystemModstamp, change_time,
       row_number() OVER (ORDER BY change_time, Id) AS change_order
FROM w
WHERE change_time > (SELECT b FROM bound)
