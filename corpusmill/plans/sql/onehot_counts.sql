SELECT "column", positives FROM (
  SELECT 'claim_vegan' AS "column", CAST(COUNT(*) FILTER (WHERE claim_vegan = 1) AS BIGINT) AS positives FROM product_texts
UNION ALL
  SELECT 'claim_organic' AS "column", CAST(COUNT(*) FILTER (WHERE claim_organic = 1) AS BIGINT) AS positives FROM product_texts
UNION ALL
  SELECT 'claim_gluten_free' AS "column", CAST(COUNT(*) FILTER (WHERE claim_gluten_free = 1) AS BIGINT) AS positives FROM product_texts
UNION ALL
  SELECT 'claim_lactose_free' AS "column", CAST(COUNT(*) FILTER (WHERE claim_lactose_free = 1) AS BIGINT) AS positives FROM product_texts
UNION ALL
  SELECT 'claim_fairtrade' AS "column", CAST(COUNT(*) FILTER (WHERE claim_fairtrade = 1) AS BIGINT) AS positives FROM product_texts
)
ORDER BY positives DESC, "column"
