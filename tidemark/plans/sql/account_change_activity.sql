SELECT AccountId, count(*) AS versions, count(DISTINCT Id) AS opportunities,
       max(try_cast(nullif(SystemModstamp, '') AS TIMESTAMPTZ)) AS last_change
FROM opportunity_feed
GROUP BY AccountId
