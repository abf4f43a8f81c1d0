WITH rows AS (
  SELECT pvid, text, list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE') AS labels FROM labelled_texts
  WHERE text IS NOT NULL AND text <> 'None'),
pairs AS (SELECT pvid, text, unnest(list_distinct(labels)) AS label FROM rows),
frequent AS (SELECT label FROM pairs GROUP BY label HAVING COUNT(*) >= 100),
per_text AS (
  SELECT text, list_sort(list_distinct(list(label))) AS labels
  FROM pairs WHERE label IN (SELECT label FROM frequent) GROUP BY text),
pv AS (SELECT text, MIN(pvid) AS pvid FROM rows GROUP BY text)
SELECT p.text, p.labels[1] AS label, pv.pvid
FROM per_text p JOIN pv ON p.text = pv.text
WHERE len(p.labels) = 1
