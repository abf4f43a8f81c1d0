WITH rows AS (
  SELECT pvid, text, list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE') AS labels FROM labelled_texts WHERE text IS NOT NULL AND text <> 'None'),
kept AS (SELECT * FROM rows WHERE len(labels) > 0),
run AS (
  SELECT pvid, cats FROM model_scores
  WHERE run_id = (SELECT MIN(run_id) FROM model_scores) AND cats IS NOT NULL),
d AS (SELECT k.labels, r.cats FROM kept k JOIN run r ON k.pvid = r.pvid),
top AS (
  SELECT labels[1] AS actual, list_filter(map_entries(cats), lambda e: e.value IS NOT NULL) AS entries FROM d),
named AS (
  SELECT actual, entries[list_position(list_transform(entries, lambda e: e.value), list_max(list_transform(entries, lambda e: e.value)))].key AS predicted
  FROM top)
SELECT actual, predicted, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY actual) AS share
FROM named GROUP BY actual, predicted
