WITH r AS (
  SELECT run_id, json_extract(metrics, '$.performance.ents_per_type') AS per_type
  FROM run_metrics
  WHERE json_valid(metrics) AND json_type(metrics) = 'OBJECT'
    AND json_type(metrics, '$.performance.ents_per_type') = 'OBJECT'),
k AS (SELECT run_id, per_type, unnest(json_keys(per_type)) AS entity_type FROM r),
e AS (SELECT run_id, entity_type, json_extract(per_type, '$."' || entity_type || '"') AS entry FROM k),
m AS (SELECT run_id, entity_type, entry, unnest(['p', 'r', 'f']) AS measure FROM e)
SELECT run_id, entity_type, measure, CAST(json_extract(entry, '$.' || measure) AS DOUBLE) * 100 AS value
FROM m
WHERE json_type(entry) = 'OBJECT' AND json_type(entry, '$.' || measure) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
ORDER BY run_id, entity_type, measure
