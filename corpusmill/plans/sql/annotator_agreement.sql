WITH accepted AS (
  SELECT text, _session_id AS annotator, spans FROM text_annotations
  WHERE answer = 'accept' AND text IS NOT NULL AND _session_id IS NOT NULL),
seen AS (SELECT DISTINCT text, annotator FROM accepted),
spans AS (
  SELECT DISTINCT text, annotator, s.start, s."end", upper(s.label) AS label
  FROM (SELECT text, annotator, unnest(spans) AS s FROM accepted)
  WHERE s.start >= 0 AND s.start < s."end" AND s."end" <= length(text) AND s.label IS NOT NULL),
sizes AS (SELECT text, annotator, COUNT(s.start) AS n FROM seen LEFT JOIN spans s USING (text, annotator) GROUP BY text, annotator),
matches AS (
  SELECT a.text, a.annotator AS annotator_a, b.annotator AS annotator_b, COUNT(*) AS n
  FROM spans a JOIN spans b ON a.text = b.text AND a.start = b.start AND a."end" = b."end" AND a.label = b.label AND a.annotator < b.annotator
  GROUP BY a.text, a.annotator, b.annotator),
pairs AS (
  SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, COUNT(*) AS texts,
         CAST(SUM(a.n) AS BIGINT) AS spans_a, CAST(SUM(b.n) AS BIGINT) AS spans_b, CAST(SUM(COALESCE(m.n, 0)) AS BIGINT) AS matched
  FROM sizes a JOIN sizes b ON a.text = b.text AND a.annotator < b.annotator
  LEFT JOIN matches m ON m.text = a.text AND m.annotator_a = a.annotator AND m.annotator_b = b.annotator
  GROUP BY a.annotator, b.annotator)
SELECT *, CASE WHEN spans_a + spans_b > 0 THEN 2 * matched / (spans_a + spans_b) END AS f FROM pairs
