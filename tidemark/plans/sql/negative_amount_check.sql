SELECT opportunity_id, amount FROM fct_opportunities WHERE amount < 0
