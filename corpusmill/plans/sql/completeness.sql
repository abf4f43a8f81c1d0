WITH per_cat AS (
  SELECT cat_l1, COUNT(*) AS rows,
         COUNT(record_id) AS nn_record_id,
         COUNT(pvid) AS nn_pvid,
         COUNT(gtin) AS nn_gtin,
         COUNT(market_id) AS nn_market_id,
         COUNT(market) AS nn_market,
         COUNT(cat_l1) AS nn_cat_l1,
         COUNT(text) AS nn_text,
         COUNT(claim_vegan) AS nn_claim_vegan,
         COUNT(claim_organic) AS nn_claim_organic,
         COUNT(claim_gluten_free) AS nn_claim_gluten_free,
         COUNT(claim_lactose_free) AS nn_claim_lactose_free,
         COUNT(claim_fairtrade) AS nn_claim_fairtrade,
         COUNT(updated_at) AS nn_updated_at,
         COUNT(extracted_at) AS nn_extracted_at
  FROM product_texts GROUP BY cat_l1),
overall AS (
  SELECT 'all' AS scope, NULL::VARCHAR AS cat_l1, SUM(rows) AS rows,
         SUM(nn_record_id) AS nn_record_id, SUM(nn_pvid) AS nn_pvid, SUM(nn_gtin) AS nn_gtin, SUM(nn_market_id) AS nn_market_id, SUM(nn_market) AS nn_market, SUM(nn_cat_l1) AS nn_cat_l1, SUM(nn_text) AS nn_text, SUM(nn_claim_vegan) AS nn_claim_vegan, SUM(nn_claim_organic) AS nn_claim_organic, SUM(nn_claim_gluten_free) AS nn_claim_gluten_free, SUM(nn_claim_lactose_free) AS nn_claim_lactose_free, SUM(nn_claim_fairtrade) AS nn_claim_fairtrade, SUM(nn_updated_at) AS nn_updated_at, SUM(nn_extracted_at) AS nn_extracted_at
  FROM per_cat),
g AS (
  SELECT * FROM overall
  UNION ALL
  SELECT 'category' AS scope, cat_l1, rows, nn_record_id, nn_pvid, nn_gtin, nn_market_id, nn_market, nn_cat_l1, nn_text, nn_claim_vegan, nn_claim_organic, nn_claim_gluten_free, nn_claim_lactose_free, nn_claim_fairtrade, nn_updated_at, nn_extracted_at FROM per_cat)
SELECT scope, cat_l1, 'record_id' AS column, CAST(nn_record_id AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'pvid' AS column, CAST(nn_pvid AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'gtin' AS column, CAST(nn_gtin AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'market_id' AS column, CAST(nn_market_id AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'market' AS column, CAST(nn_market AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'cat_l1' AS column, CAST(nn_cat_l1 AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'text' AS column, CAST(nn_text AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'claim_vegan' AS column, CAST(nn_claim_vegan AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'claim_organic' AS column, CAST(nn_claim_organic AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'claim_gluten_free' AS column, CAST(nn_claim_gluten_free AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'claim_lactose_free' AS column, CAST(nn_claim_lactose_free AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'claim_fairtrade' AS column, CAST(nn_claim_fairtrade AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'updated_at' AS column, CAST(nn_updated_at AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
UNION ALL
SELECT scope, cat_l1, 'extracted_at' AS column, CAST(nn_extracted_at AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM g
