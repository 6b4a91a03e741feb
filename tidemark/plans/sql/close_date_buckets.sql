SELECT b.bucket,
       count(f.opportunity_id) AS open_count,
       CAST(round(coalesce(sum(f.amount), 0), 2) AS DECIMAL(38, 2)) AS open_amount,
       CAST(round(coalesce(sum(f.amount * f.probability) * 0.01, 0), 2) AS DECIMAL(38, 2)) AS weighted_amount
FROM (VALUES ('0-30', 0, 30), ('31-60', 31, 60), ('61-90', 61, 90)) AS b(bucket, lo, hi)
LEFT JOIN (
  SELECT *, (close_date - DATE '2026-02-14') AS days FROM fct_opportunities WHERE is_closed = false
) f ON f.days BETWEEN b.lo AND b.hi
GROUP BY b.bucket
