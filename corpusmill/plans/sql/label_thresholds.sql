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
labels AS (SELECT DISTINCT unnest(labels) AS l FROM d),
pairs AS (
  SELECT labels.l AS label, list_contains(d.labels, labels.l) AS positive,
         COALESCE(list_extract(map_extract(d.cats, labels.l), 1), 0.0) AS score
  FROM d CROSS JOIN labels),
cuts AS (SELECT DISTINCT label, score AS t FROM pairs UNION SELECT l, 0.5 FROM labels),
counts AS (
  SELECT c.label, c.t, COUNT(*) FILTER (WHERE positive AND score >= t) AS tp,
         COUNT(*) FILTER (WHERE NOT positive AND score >= t) AS fp,
         COUNT(*) FILTER (WHERE positive AND score < t) AS fn,
         bool_or(score = t) AS occurs
  FROM cuts c JOIN pairs p ON c.label = p.label GROUP BY c.label, c.t),
scored AS (SELECT *, 2 * tp / (2 * tp + fp + fn) AS f FROM counts),
best AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY f DESC, t DESC) AS r FROM scored WHERE occurs)
SELECT b.label, b.t AS threshold, b.f AS best_f, b.tp, b.fp, b.fn, s.f AS default_f
FROM best b JOIN scored s ON b.label = s.label AND s.t = 0.5
WHERE b.r = 1
