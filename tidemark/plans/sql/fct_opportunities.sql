SELECT * FROM fct_opportunities
