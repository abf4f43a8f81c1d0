SELECT entity, count FROM (
  SELECT 'allergen' AS entity, CAST(COALESCE(SUM(CASE WHEN allergen IS NULL OR allergen = ['None'] THEN 0 ELSE len(allergen) END), 0) AS BIGINT) AS count FROM entity_truth
  UNION ALL
  SELECT 'ingredient' AS entity, CAST(COALESCE(SUM(CASE WHEN ingredient IS NULL OR ingredient = ['None'] THEN 0 ELSE len(ingredient) END), 0) AS BIGINT) AS count FROM entity_truth)
ORDER BY count DESC, entity
