SELECT * FROM dim_accounts
