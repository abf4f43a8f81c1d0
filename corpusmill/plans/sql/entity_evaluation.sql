WITH run AS (
  SELECT pvid, ents FROM model_scores
  WHERE run_id = (SELECT MIN(run_id) FROM model_scores) AND ents IS NOT NULL),
rows AS (SELECT e.pvid, e.market, e.text, e.allergen, e.ingredient, r.ents FROM entity_truth e JOIN run r ON e.pvid = r.pvid),
typed AS (
  SELECT pvid, market, 'allergen' AS entity_type, list_filter(coalesce(allergen, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> 'None') AS gt, list_transform(list_filter(ents, lambda s: s.label = 'ALLERGEN' AND s.start >= 0 AND s.start <= s."end" AND s."end" <= length(text)), lambda s: substring(text, s.start + 1, s."end" - s.start)) AS found FROM rows
  UNION ALL
  SELECT pvid, market, 'ingredient' AS entity_type, list_filter(coalesce(ingredient, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> 'None') AS gt, list_transform(list_filter(ents, lambda s: s.label = 'INGREDIENT' AND s.start >= 0 AND s.start <= s."end" AND s."end" <= length(text)), lambda s: substring(text, s.start + 1, s."end" - s.start)) AS found FROM rows),
ev AS (
  SELECT pvid, market, entity_type, gt, found,
         CASE WHEN len(found) = 0 THEN 0.0
              WHEN len(gt) = 0 THEN NULL
              ELSE round_even(100.0 * len(list_intersect(list_distinct(gt), list_distinct(found))) / len(gt), 0) END AS overlap
  FROM typed)
SELECT * FROM ev
