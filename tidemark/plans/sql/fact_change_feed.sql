WITH marks AS (
  SELECT sf_object, date_trunc('second', last_systemmodstamp - INTERVAL 10 MINUTE) AS b FROM sync_watermarks
), exports AS (
  SELECT load, Id AS opportunity_id, AccountId AS account_id, Name AS opportunity_name, StageName AS stage_name,
         try_cast(CAST(Amount AS VARCHAR) AS DECIMAL(38, 9)) AS amount,
         try_cast(CAST(Probability AS VARCHAR) AS DECIMAL(38, 9)) AS probability,
         CAST(try_strptime(nullif(CloseDate, ''), '%Y-%m-%d') AS DATE) AS close_date, Type AS opportunity_type,
         IsClosed AS is_closed, IsWon AS is_won, CAST(NULL AS VARCHAR) AS currency_iso_code,
         try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS source_last_modified_at, IsDeleted AS is_deleted
  FROM (SELECT 1 AS load, * FROM opportunity_feed UNION ALL BY NAME SELECT 2 AS load, * FROM opportunity_feed_next)
), first_load AS (
  SELECT * FROM exports WHERE load = 1 AND source_last_modified_at > (SELECT b FROM marks WHERE sf_object = 'Opportunity')
), next_load AS (
  SELECT * FROM exports
  WHERE load = 2 AND source_last_modified_at > (
    SELECT date_trunc('second', max(source_last_modified_at) - INTERVAL 10 MINUTE) FROM first_load)
), landed AS (
  SELECT 0 AS load, opportunity_id, account_id, opportunity_name, stage_name, amount, probability, close_date, opportunity_type,
         is_closed, is_won, currency_iso_code, systemmodstamp AS source_last_modified_at, coalesce(is_deleted, false) AS is_deleted,
         extracted_at
  FROM stg_opportunities s WHERE NOT EXISTS (SELECT 1 FROM first_load f WHERE f.opportunity_id = s.opportunity_id)
  UNION ALL SELECT *, NULL FROM first_load
), before AS (
  SELECT * FROM landed WHERE NOT is_deleted
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY source_last_modified_at DESC NULLS LAST,
      extracted_at DESC NULLS FIRST, account_id NULLS FIRST, opportunity_name NULLS FIRST, stage_name NULLS FIRST,
      amount NULLS FIRST, probability NULLS FIRST, close_date NULLS FIRST, opportunity_type NULLS FIRST,
      is_closed NULLS FIRST, is_won NULLS FIRST, currency_iso_code NULLS FIRST) = 1
), winners AS (
  SELECT * FROM next_load
  WHERE NOT is_deleted AND source_last_modified_at >= (SELECT max(source_last_modified_at) FROM before)
  QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY source_last_modified_at DESC,
      account_id NULLS FIRST, opportunity_name NULLS FIRST, stage_name NULLS FIRST,
      amount NULLS FIRST, probability NULLS FIRST, close_date NULLS FIRST, opportunity_type NULLS FIRST,
      is_closed NULLS FIRST, is_won NULLS FIRST, currency_iso_code NULLS FIRST) = 1
), account_batch AS (
  SELECT Id, Name, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) AS t, IsDeleted AS deleted FROM account_feed
  WHERE try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ) > (SELECT b FROM marks WHERE sf_object = 'Account')
), names AS (
  SELECT Id, Name FROM (
    SELECT account_id AS Id, account_name AS Name, systemmodstamp AS t, coalesce(is_deleted, false) AS deleted, extracted_at
    FROM stg_accounts a WHERE NOT EXISTS (SELECT 1 FROM account_batch b WHERE b.Id = a.account_id)
    UNION ALL SELECT *, TIMESTAMPTZ '2026-03-14 02:00:00+00' FROM account_batch
  ) WHERE NOT deleted
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY t DESC NULLS LAST, extracted_at DESC NULLS FIRST) = 1
)
SELECT w.opportunity_id, CASE WHEN b.opportunity_id IS NULL THEN 'added' ELSE 'updated' END AS change,
       b.source_last_modified_at AS previous_modified_at, w.account_id, n.Name AS account_name, w.opportunity_name, w.stage_name,
       w.amount, w.probability, w.close_date, w.opportunity_type, w.is_closed, w.is_won, w.currency_iso_code, w.source_last_modified_at
FROM winners w LEFT JOIN before b ON b.opportunity_id = w.opportunity_id LEFT JOIN names n ON n.Id = w.account_id
WHERE b.opportunity_id IS NULL OR
      (w.account_id, w.opportunity_name, w.stage_name, w.amount, w.probability, w.close_date, w.opportunity_type, w.is_closed,
       w.is_won, w.currency_iso_code, w.source_last_modified_at) IS DISTINCT FROM
      (b.account_id, b.opportunity_name, b.stage_name, b.amount, b.probability, b.close_date, b.opportunity_type, b.is_closed,
       b.is_won, b.currency_iso_code, b.source_last_modified_at)
