-- Clean names, faults of the stored ones and the number of other buyers with the same clean name.
WITH w AS (
  SELECT string_agg(chr(c), '') AS space FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) t(c)
), n AS (
  SELECT buyer_id, first_name AS f, last_name AS l, trim(nfc_normalize(first_name), space) AS cf,
         trim(nfc_normalize(last_name), space) AS cl, space
  FROM buyers, w
), shared AS (
  SELECT lower(cf) AS lf, lower(cl) AS ll, COUNT(DISTINCT buyer_id) AS ids FROM n WHERE cf <> '' AND cl <> '' GROUP BY 1, 2
)
SELECT buyer_id, cf AS clean_first_name, cl AS clean_last_name,
       COALESCE(f <> trim(f, space), FALSE) OR COALESCE(l <> trim(l, space), FALSE) AS padded,
       COALESCE(f = upper(f) AND f <> lower(f), FALSE) OR COALESCE(l = upper(l) AND l <> lower(l), FALSE) AS upper_case,
       COALESCE(f <> nfc_normalize(f), FALSE) OR COALESCE(l <> nfc_normalize(l), FALSE) AS decomposed,
       COALESCE(ids - 1, 0) AS namesakes
FROM n LEFT JOIN shared ON lower(cf) = lf AND lower(cl) = ll
