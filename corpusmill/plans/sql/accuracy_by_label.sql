WITH rows AS (
  SELECT pvid, text, list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE') AS labels FROM labelled_texts WHERE text IS NOT NULL AND text <> 'None'),
kept AS (SELECT * FROM rows WHERE len(labels) > 0),
run AS (
  SELECT pvid, cats FROM model_scores
  WHERE run_id = (SELECT MIN(run_id) FROM model_scores) AND cats IS NOT NULL),
mk AS (SELECT pvid, MIN(struct_pack(r := record_id, m := market)).m AS market FROM product_texts GROUP BY pvid),
ev AS (
  SELECT k.pvid, k.text, mk.market, k.labels,
         list_sort(list_transform(list_filter(map_entries(r.cats),
                   lambda e: round(e.value, 2) > round(cardinality(r.cats) / 100, 2)), lambda e: e.key)) AS predicted
  FROM kept k JOIN run r ON k.pvid = r.pvid LEFT JOIN mk ON k.pvid = mk.pvid),
dev AS (
  SELECT pvid, text, market, labels, predicted,
         len(list_intersect(list_distinct(labels), predicted)) / len(list_distinct(labels)) AS accuracy
  FROM ev)
, triples AS (SELECT DISTINCT unnest(list_distinct(labels)) AS label, accuracy, text FROM dev)
SELECT label, AVG(accuracy) AS mean_accuracy, COUNT(*) AS triples FROM triples GROUP BY label
