SELECT max_extracted_at
FROM (SELECT max(extracted_at) AS max_extracted_at FROM raw_opportunities)
WHERE max_extracted_at IS NULL
   OR max_extracted_at < TIMESTAMPTZ '2026-02-22 00:00:00+00' - INTERVAL 7 DAY
