WITH run AS (SELECT * FROM model_scores WHERE run_id = (SELECT MIN(run_id) FROM model_scores)),
labelled AS (SELECT DISTINCT pvid FROM labelled_texts WHERE len(list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE')) > 0),
cands AS (
  SELECT pvid,
         list_reduce(map_entries(cats), lambda a, b: CASE WHEN b.value > a.value OR (b.value = a.value AND b.key < a.key)
                                                       THEN b ELSE a END) AS top
  FROM run
  WHERE cats IS NOT NULL AND cardinality(cats) > 0 AND pvid NOT IN (SELECT pvid FROM labelled WHERE pvid IS NOT NULL)),
scored AS (SELECT pvid, top.key AS top_label, top.value AS top_score, abs(top.value - 0.5) AS certainty FROM cands)
SELECT CAST(row_number() OVER (ORDER BY certainty, pvid) AS INTEGER) AS rank, pvid, top_label, top_score, certainty
FROM scored
ORDER BY certainty, pvid
LIMIT 100
