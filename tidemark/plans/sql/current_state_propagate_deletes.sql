SELECT opportunity_id, account_id, opportunity_name, stage_name, amount, probability, close_date,
       opportunity_type, forecast_category_name, is_closed, is_won, lead_source, next_step,
       owner_id, currency_iso_code, systemmodstamp, extracted_at, CAST(1 AS BIGINT) AS row_priority
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY opportunity_id
    ORDER BY systemmodstamp DESC NULLS LAST, extracted_at DESC NULLS FIRST,
             account_id NULLS FIRST, opportunity_name NULLS FIRST, stage_name NULLS FIRST,
             amount NULLS FIRST, probability NULLS FIRST, close_date NULLS FIRST,
             opportunity_type NULLS FIRST, forecast_category_name NULLS FIRST,
             is_closed NULLS FIRST, is_won NULLS FIRST, lead_source NULLS FIRST,
             next_step NULLS FIRST, owner_id NULLS FIRST, currency_iso_code NULLS FIRST,
             is_deleted DESC NULLS LAST) AS rn
  FROM stg_opportunities
) WHERE rn = 1 AND NOT coalesce(is_deleted, false)
