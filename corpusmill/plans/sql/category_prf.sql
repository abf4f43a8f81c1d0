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
labels AS (
  SELECT DISTINCT l FROM (SELECT unnest(labels) AS l FROM d UNION ALL SELECT unnest(map_keys(cats)) AS l FROM d)),
pairs AS (
  SELECT labels.l AS label, list_contains(d.labels, labels.l) AS positive,
         COALESCE(list_extract(map_extract(d.cats, labels.l), 1), 0.0) AS score
  FROM d CROSS JOIN labels),
counts AS (
  SELECT label, COUNT(*) FILTER (WHERE positive AND score >= 0.5) AS tp,
         COUNT(*) FILTER (WHERE NOT positive AND score >= 0.5) AS fp,
         COUNT(*) FILTER (WHERE positive AND score < 0.5) AS fn
  FROM pairs GROUP BY label),
auc AS (
  SELECT p.label, AVG(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM pairs p JOIN pairs n ON p.label = n.label AND p.positive AND NOT n.positive
  GROUP BY p.label),
prf AS (
  SELECT c.label, c.tp, c.fp, c.fn,
         CASE WHEN c.tp + c.fp > 0 THEN c.tp / (c.tp + c.fp) END AS precision,
         CASE WHEN c.tp + c.fn > 0 THEN c.tp / (c.tp + c.fn) END AS recall,
         a.auc
  FROM counts c LEFT JOIN auc a ON c.label = a.label),
per_label AS (
  SELECT label, tp, fp, fn, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f, auc
  FROM prf),
micro AS (
  SELECT SUM(tp) AS tp, SUM(fp) AS fp, SUM(fn) AS fn FROM counts),
micro_prf AS (
  SELECT tp, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r
  FROM micro)
SELECT label, tp, fp, fn, precision, recall, f, auc FROM per_label
UNION ALL
SELECT 'MICRO', CAST(tp AS BIGINT), CAST(fp AS BIGINT), CAST(fn AS BIGINT), p, r,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END, NULL::DOUBLE FROM micro_prf
UNION ALL
SELECT 'MACRO', NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, AVG(precision), AVG(recall), AVG(f), NULL::DOUBLE FROM per_label
