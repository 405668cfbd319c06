-- Buyers whose all-time total is above the mean single purchase.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
base AS (SELECT CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS m FROM p WHERE amount IS NOT NULL),
t AS (
  SELECT p.buyer_id, b.first_name || ' ' || b.last_name AS full_name, SUM(p.amount) AS total_amount
  FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
  GROUP BY p.buyer_id, b.first_name, b.last_name
)
SELECT t.* FROM t WHERE CAST(total_amount AS DOUBLE) > (SELECT m FROM base)
