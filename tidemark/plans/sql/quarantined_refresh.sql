WITH accounts AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY coalesce(is_deleted, false), systemmodstamp DESC NULLS LAST,
                                                                extracted_at DESC NULLS FIRST) AS place
  FROM stg_accounts
), account_reasons AS (
  SELECT account_id, is_deleted,
         CASE WHEN account_id IS NULL THEN 'missing_id' WHEN place > 1 THEN 'repeated_id'
              WHEN NOT coalesce(is_deleted, false) AND systemmodstamp IS NULL THEN 'missing_stamp' END AS reason
  FROM accounts
), barred AS (
  SELECT opportunity_id,
         CASE WHEN account_id IS NOT NULL AND account_id NOT IN (
                SELECT account_id FROM account_reasons WHERE reason IS NULL AND NOT coalesce(is_deleted, false)) THEN 'unknown_account'
              WHEN amount < 0 THEN 'negative_amount' END AS reason
  FROM current_opportunities WHERE opportunity_id IS NOT NULL
), snapshots AS (
  SELECT opportunity_id, row_number() OVER (PARTITION BY opportunity_id, snapshot_date) AS place FROM opportunity_snapshots
), judged AS (
  SELECT 'raw_accounts' AS source_table, account_id AS record_id, reason FROM account_reasons
  UNION ALL SELECT 'raw_contacts', contact_id, CASE WHEN contact_id IS NULL THEN 'missing_id' END FROM stg_contacts
  UNION ALL SELECT 'raw_opportunities', o.opportunity_id, CASE WHEN o.opportunity_id IS NULL THEN 'missing_id' ELSE b.reason END
            FROM stg_opportunities o LEFT JOIN barred b ON b.opportunity_id = o.opportunity_id
  UNION ALL SELECT 'opportunity_snapshots', opportunity_id,
                   CASE WHEN opportunity_id IS NULL THEN 'missing_id' WHEN place > 1 THEN 'repeated_day' END FROM snapshots
)
SELECT source_table, record_id, reason, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
