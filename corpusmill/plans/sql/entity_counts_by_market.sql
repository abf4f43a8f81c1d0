SELECT market, entity, count FROM (
  SELECT market, 'allergen' AS entity, CAST(SUM(CASE WHEN allergen IS NULL OR allergen = ['None'] THEN 0 ELSE len(allergen) END) AS BIGINT) AS count FROM entity_truth GROUP BY market
  UNION ALL
  SELECT market, 'ingredient' AS entity, CAST(SUM(CASE WHEN ingredient IS NULL OR ingredient = ['None'] THEN 0 ELSE len(ingredient) END) AS BIGINT) AS count FROM entity_truth GROUP BY market)
ORDER BY market NULLS LAST, count DESC, entity
