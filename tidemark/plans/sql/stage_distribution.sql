SELECT stage_name, count(*) AS opportunity_count,
       CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(38, 2)) AS total_amount,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM fct_opportunities) AS share
FROM fct_opportunities
GROUP BY stage_name
