SELECT raw_populated, typed_populated,
       CASE WHEN raw_populated = 0 THEN 0.0
            ELSE 1 - CAST(typed_populated AS DOUBLE) / raw_populated END AS failure_ratio
FROM (
  SELECT (SELECT count(*) FROM raw_accounts WHERE AnnualRevenue IS NOT NULL AND AnnualRevenue <> '') AS raw_populated,
         (SELECT count(annual_revenue) FROM stg_accounts) AS typed_populated
)
WHERE raw_populated > 0 AND (raw_populated - typed_populated) * 100 > raw_populated * 5
