WITH rows AS (
  SELECT list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE') AS labels FROM labelled_texts WHERE text IS NOT NULL AND text <> 'None'),
s AS (SELECT labels[1] AS stratum, COUNT(*) AS n FROM rows WHERE len(labels) > 0 GROUP BY 1),
q AS (SELECT stratum, n, floor(0.3 * n) AS base, 0.3 * n - floor(0.3 * n) AS frac FROM s),
extra AS (SELECT CAST(ceil(0.3 * (SELECT SUM(n) FROM s)) AS BIGINT) - (SELECT SUM(base) FROM q) AS k),
ranked AS (SELECT *, row_number() OVER (ORDER BY frac DESC, n DESC, stratum) AS r FROM q),
per AS (
  SELECT stratum, CAST(n - base - CASE WHEN r <= (SELECT k FROM extra) THEN 1 ELSE 0 END AS BIGINT) AS train,
         CAST(base + CASE WHEN r <= (SELECT k FROM extra) THEN 1 ELSE 0 END AS BIGINT) AS dev, CAST(n AS BIGINT) AS total
  FROM ranked)
SELECT * FROM per
UNION ALL
SELECT NULL::VARCHAR AS stratum, CAST(SUM(train) AS BIGINT), CAST(SUM(dev) AS BIGINT), CAST(SUM(total) AS BIGINT) FROM per
