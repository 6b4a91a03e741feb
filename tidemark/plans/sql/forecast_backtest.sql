WITH covered AS (
  SELECT h.*, o.is_won, o.opportunity_id IS NOT NULL AND h.stage_name IS NOT NULL
              AND h.stage_name NOT IN ('Closed Won', 'Closed Lost') AS counts
  FROM history h LEFT JOIN current_opportunities o ON o.opportunity_id = h.opportunity_id AND o.is_closed
), per_day AS (
  SELECT snapshot_date, count(*) FILTER (WHERE counts) AS closed_deals,
         CAST(round(coalesce(sum(amount * probability) FILTER (WHERE counts) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS expected_amount,
         CAST(round(coalesce(sum(amount) FILTER (WHERE counts AND is_won), 0), 2) AS DECIMAL(38, 2)) AS won_amount
  FROM covered GROUP BY snapshot_date
)
SELECT *, CASE WHEN expected_amount <> 0 THEN CAST(won_amount AS DOUBLE) / CAST(expected_amount AS DOUBLE) END AS realised_ratio
FROM per_day
