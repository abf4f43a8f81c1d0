WITH t AS (SELECT pvid, MIN(text) AS text FROM entity_truth GROUP BY pvid)
SELECT s.pvid, s.run_id,
       MAP {'ingredients': list_transform(list_filter(coalesce(s.ents, []), lambda e: e.label = 'INGREDIENT' AND e.start >= 0 AND e.start <= e."end" AND e."end" <= length(t.text)), lambda e: substring(t.text, e.start + 1, e."end" - e.start)), 'allergens': list_transform(list_filter(coalesce(s.ents, []), lambda e: e.label = 'ALLERGEN' AND e.start >= 0 AND e.start <= e."end" AND e."end" <= length(t.text)), lambda e: substring(t.text, e.start + 1, e."end" - e.start))} AS entities
FROM model_scores s JOIN t ON s.pvid = t.pvid
WHERE s.ents IS NOT NULL AND t.text IS NOT NULL
