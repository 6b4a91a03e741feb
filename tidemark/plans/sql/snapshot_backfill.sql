WITH days AS (
  SELECT CAST(d AS DATE) AS snapshot_date, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 2 HOUR AS seen_at
  FROM (SELECT unnest(generate_series((SELECT min(snapshot_date) FROM history)::TIMESTAMP, TIMESTAMP '2026-03-13', INTERVAL 1 DAY)) AS d)
  WHERE CAST(d AS DATE) NOT IN (SELECT snapshot_date FROM history)
), states AS (
  SELECT opportunity_id, systemmodstamp AS known_at, systemmodstamp AS modified_at, stage_name, amount, probability, close_date
  FROM stg_opportunities WHERE NOT coalesce(is_deleted, false)
  UNION ALL
  SELECT Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ), try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ), StageName,
         try_cast(CAST(Amount AS VARCHAR) AS DECIMAL(38, 9)), try_cast(CAST(Probability AS VARCHAR) AS DECIMAL(38, 9)),
         CAST(try_strptime(nullif(CloseDate, ''), '%Y-%m-%d') AS DATE)
  FROM opportunity_feed WHERE NOT IsDeleted
  UNION ALL
  SELECT opportunity_id, CAST(snapshot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 2 HOUR, source_last_modified_at,
         stage_name, amount, probability, close_date
  FROM history
)
SELECT opportunity_id, snapshot_date, stage_name, amount, probability, close_date, modified_at AS source_last_modified_at
FROM days JOIN states ON known_at <= seen_at
WHERE opportunity_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY opportunity_id, snapshot_date
  ORDER BY known_at DESC, modified_at DESC NULLS LAST, stage_name DESC NULLS LAST, amount DESC NULLS LAST,
           probability DESC NULLS LAST, close_date DESC NULLS LAST) = 1
