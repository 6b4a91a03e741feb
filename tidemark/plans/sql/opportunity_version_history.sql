WITH versions AS (
  SELECT opportunity_id, systemmodstamp, account_id, owner_id, stage_name, amount, probability, close_date, is_closed, is_won, is_deleted
  FROM stg_opportunities
  UNION ALL
  SELECT Id, try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ), AccountId, OwnerId, StageName,
         try_cast(CAST(Amount AS VARCHAR) AS DECIMAL(38, 9)), try_cast(CAST(Probability AS VARCHAR) AS DECIMAL(38, 9)),
         CAST(try_strptime(nullif(CloseDate, ''), '%Y-%m-%d') AS DATE), IsClosed, IsWon, IsDeleted
  FROM opportunity_feed
), one_each AS (
  SELECT * FROM versions WHERE opportunity_id IS NOT NULL AND systemmodstamp IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY opportunity_id, systemmodstamp
    ORDER BY account_id DESC NULLS LAST, owner_id DESC NULLS LAST, stage_name DESC NULLS LAST, amount DESC NULLS LAST,
             probability DESC NULLS LAST, close_date DESC NULLS LAST, is_closed DESC NULLS LAST, is_won DESC NULLS LAST,
             is_deleted DESC NULLS LAST) = 1
)
SELECT opportunity_id, systemmodstamp AS valid_from,
       lead(systemmodstamp) OVER w AS valid_to, lead(systemmodstamp) OVER w IS NULL AS is_current,
       account_id, owner_id, stage_name, amount, probability, close_date, is_closed, is_won, is_deleted
FROM one_each
WINDOW w AS (PARTITION BY opportunity_id ORDER BY systemmodstamp)
