WITH t1 AS (
  SELECT opportunity_id, account_id, opportunity_name, stage_name, amount, probability, close_date, opportunity_type, forecast_category_name, is_closed, is_won, lead_source, next_step, owner_id, currency_iso_code, systemmodstamp, extracted_at, CAST(1 AS BIGINT) AS row_priority
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY opportunity_id
      ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC NULLS FIRST,
               account_id NULLS FIRST, opportunity_name NULLS FIRST, stage_name NULLS FIRST,
               amount NULLS FIRST, probability NULLS FIRST, close_date NULLS FIRST,
               opportunity_type NULLS FIRST, forecast_category_name NULLS FIRST,
               is_closed NULLS FIRST, is_won NULLS FIRST, lead_source NULLS FIRST,
               next_step NULLS FIRST, owner_id NULLS FIRST, currency_iso_code NULLS FIRST) AS rn
    FROM stg_opportunities
    WHERE NOT coalesce(is_deleted, false) AND (extracted_at IS NULL OR extracted_at <= TIMESTAMPTZ '2026-02-07 03:00:00+00')
  ) WHERE rn = 1
), t1_max AS (
  SELECT coalesce(max(systemmodstamp), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM t1
), winners AS (
  SELECT opportunity_id, account_id, opportunity_name, stage_name, amount, probability, close_date, opportunity_type, forecast_category_name, is_closed, is_won, lead_source, next_step, owner_id, currency_iso_code, systemmodstamp, extracted_at, CAST(1 AS BIGINT) AS row_priority
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY opportunity_id
      ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC NULLS FIRST,
               account_id NULLS FIRST, opportunity_name NULLS FIRST, stage_name NULLS FIRST,
               amount NULLS FIRST, probability NULLS FIRST, close_date NULLS FIRST,
               opportunity_type NULLS FIRST, forecast_category_name NULLS FIRST,
               is_closed NULLS FIRST, is_won NULLS FIRST, lead_source NULLS FIRST,
               next_step NULLS FIRST, owner_id NULLS FIRST, currency_iso_code NULLS FIRST) AS rn
    FROM stg_opportunities
    WHERE NOT coalesce(is_deleted, false) AND systemmodstamp >= (SELECT m FROM t1_max)
  ) WHERE rn = 1
), incremental AS (
SELECT * FROM t1 WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.opportunity_id = t1.opportunity_id)
UNION ALL
SELECT * FROM winners
), rebuild AS (
  SELECT * FROM current_opportunities
)
SELECT coalesce(i.opportunity_id, f.opportunity_id) AS opportunity_id,
       i.row_priority IS NOT NULL AS in_incremental,
       f.row_priority IS NOT NULL AS in_rebuild,
       i.systemmodstamp AS incremental_stamp,
       f.systemmodstamp AS rebuild_stamp
FROM incremental i FULL OUTER JOIN rebuild f ON i.opportunity_id IS NOT DISTINCT FROM f.opportunity_id
WHERE i.row_priority IS NULL OR f.row_priority IS NULL
   OR i.account_id IS DISTINCT FROM f.account_id
     OR i.opportunity_name IS DISTINCT FROM f.opportunity_name
     OR i.stage_name IS DISTINCT FROM f.stage_name
     OR i.amount IS DISTINCT FROM f.amount
     OR i.probability IS DISTINCT FROM f.probability
     OR i.close_date IS DISTINCT FROM f.close_date
     OR i.opportunity_type IS DISTINCT FROM f.opportunity_type
     OR i.forecast_category_name IS DISTINCT FROM f.forecast_category_name
     OR i.is_closed IS DISTINCT FROM f.is_closed
     OR i.is_won IS DISTINCT FROM f.is_won
     OR i.lead_source IS DISTINCT FROM f.lead_source
     OR i.next_step IS DISTINCT FROM f.next_step
     OR i.owner_id IS DISTINCT FROM f.owner_id
     OR i.currency_iso_code IS DISTINCT FROM f.currency_iso_code
     OR i.systemmodstamp IS DISTINCT FROM f.systemmodstamp
     OR i.extracted_at IS DISTINCT FROM f.extracted_at
