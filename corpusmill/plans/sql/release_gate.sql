WITH r AS (
  SELECT run_id, model_name, metrics,
         COALESCE(json_valid(metrics) AND json_type(CASE WHEN json_valid(metrics) THEN metrics END) = 'OBJECT', false) AS readable
  FROM run_metrics),
m AS (
  SELECT run_id, model_name, readable,
         CASE WHEN readable AND json_type(metrics, '$.performance.cats_micro_f') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              THEN CAST(json_extract(metrics, '$.performance.cats_micro_f') AS DOUBLE) END AS cats_micro_f,
         CASE WHEN readable AND json_type(metrics, '$.performance.ents_f') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              THEN CAST(json_extract(metrics, '$.performance.ents_f') AS DOUBLE) END AS ents_f
  FROM r)
SELECT run_id, model_name, readable, cats_micro_f, ents_f,
       COALESCE(readable AND (cats_micro_f IS NOT NULL OR ents_f IS NOT NULL)
                AND COALESCE(cats_micro_f > 0.8, true) AND COALESCE(ents_f > 0.8, true), false) AS release
FROM m
