WITH bound AS (
  SELECT CAST(date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS TIMESTAMPTZ) AS b
  FROM sync_watermarks WHERE sf_object = 'Opportunity'
), late AS (
  SELECT DISTINCT Id, SystemModstamp, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS change_time
  FROM opportunity_feed
), raw AS (
  SELECT Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS raw_stamp FROM raw_opportunities
)
SELECT l.Id, l.SystemModstamp, l.change_time,
       (epoch_us((SELECT b FROM bound)) - epoch_us(l.change_time)) / 60000000.0 AS minutes_before_bound
FROM late l
WHERE l.change_time <= (SELECT b FROM bound)
  AND NOT EXISTS (
    SELECT 1 FROM raw r WHERE r.Id = l.Id AND r.raw_stamp IS NOT NULL AND r.raw_stamp >= l.change_time
  )
