SELECT owner_id,
       count(*) FILTER (WHERE is_closed = false) AS open_count,
       CAST(round(coalesce(sum(amount) FILTER (WHERE is_closed = false), 0), 2) AS DECIMAL(38, 2)) AS open_amount,
       CAST(round(coalesce(sum(amount * probability) FILTER (WHERE is_closed = false) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS weighted_amount,
       count(*) FILTER (WHERE is_closed = true) AS closed_count,
       count(*) FILTER (WHERE is_closed = true AND is_won = true) AS won_count,
       CAST(count(*) FILTER (WHERE is_closed = true AND is_won = true) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE is_closed = true), 0) AS win_rate
FROM current_opportunities
GROUP BY owner_id
