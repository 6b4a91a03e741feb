SELECT * FROM stg_opportunities
