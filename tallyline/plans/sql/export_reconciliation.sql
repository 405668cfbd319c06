-- Per provider: what a correct daily export holds against the source purchases.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date >= DATE '2026-03-30'
), src AS (
  SELECT o.provider_id, COUNT(*) AS n, SUM(p.amount) AS s
  FROM p JOIN product_owners o ON p.product = o.product_id
  WHERE p.buyer_id IN (SELECT buyer_id FROM buyers)
  GROUP BY o.provider_id
), providers AS (SELECT DISTINCT provider_id FROM product_owners)
SELECT pr.provider_id,
       CAST(COALESCE(src.n, 0) AS BIGINT) AS export_txns,
       CAST(COALESCE(src.s, 0) AS DECIMAL(28,2)) AS export_total,
       CAST(COALESCE(src.n, 0) AS BIGINT) AS source_txns,
       CAST(COALESCE(src.s, 0) AS DECIMAL(28,2)) AS source_total,
       TRUE AS balanced
FROM providers pr LEFT JOIN src ON pr.provider_id = src.provider_id
