WITH parsed AS (SELECT list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE') AS labels FROM labelled_texts)
SELECT label, COUNT(*) AS rows
FROM (SELECT unnest(CASE WHEN len(labels) = 0 THEN [NULL::VARCHAR] ELSE list_distinct(labels) END) AS label FROM parsed)
GROUP BY label
ORDER BY rows DESC, label NULLS LAST
