WITH f AS (
  SELECT record_id, COALESCE(claim_vegan, 0) AS claim_vegan, COALESCE(claim_organic, 0) AS claim_organic, COALESCE(claim_gluten_free, 0) AS claim_gluten_free, COALESCE(claim_lactose_free, 0) AS claim_lactose_free, COALESCE(claim_fairtrade, 0) AS claim_fairtrade,
         CASE WHEN COALESCE(claim_vegan, 0) = 1 OR COALESCE(claim_organic, 0) = 1 OR COALESCE(claim_gluten_free, 0) = 1 OR COALESCE(claim_lactose_free, 0) = 1 OR COALESCE(claim_fairtrade, 0) = 1 THEN 0 ELSE 1 END AS negative
  FROM product_texts),
k AS (SELECT COUNT(*) FILTER (WHERE claim_vegan = 1) >= 100 AS k_claim_vegan, COUNT(*) FILTER (WHERE claim_organic = 1) >= 100 AS k_claim_organic, COUNT(*) FILTER (WHERE claim_gluten_free = 1) >= 100 AS k_claim_gluten_free, COUNT(*) FILTER (WHERE claim_lactose_free = 1) >= 100 AS k_claim_lactose_free, COUNT(*) FILTER (WHERE claim_fairtrade = 1) >= 100 AS k_claim_fairtrade, COUNT(*) FILTER (WHERE negative = 1) >= 100 AS k_negative FROM f)
SELECT record_id, list_filter([CASE WHEN k_claim_vegan AND claim_vegan = 1 THEN 'claim_vegan' END, CASE WHEN k_claim_organic AND claim_organic = 1 THEN 'claim_organic' END, CASE WHEN k_claim_gluten_free AND claim_gluten_free = 1 THEN 'claim_gluten_free' END, CASE WHEN k_claim_lactose_free AND claim_lactose_free = 1 THEN 'claim_lactose_free' END, CASE WHEN k_claim_fairtrade AND claim_fairtrade = 1 THEN 'claim_fairtrade' END, CASE WHEN k_negative AND negative = 1 THEN 'negative' END], lambda x: x IS NOT NULL) AS labels
FROM f, k
