WITH rows AS (
  SELECT pvid, text, list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE') AS labels FROM labelled_texts WHERE text IS NOT NULL AND text <> 'None'),
held AS (SELECT DISTINCT text, unnest(labels) AS label FROM rows),
singles AS (SELECT label, COUNT(*) AS n FROM held GROUP BY label)
SELECT a.label AS label_a, b.label AS label_b, COUNT(*) AS texts, any_value(x.n) AS texts_a, any_value(y.n) AS texts_b
FROM held a JOIN held b ON a.text = b.text AND a.label < b.label
JOIN singles x ON a.label = x.label JOIN singles y ON b.label = y.label
GROUP BY a.label, b.label
