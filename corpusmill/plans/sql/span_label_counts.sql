SELECT s.label AS label, COUNT(*) AS spans
FROM (SELECT unnest(spans) AS s FROM text_annotations)
GROUP BY s.label
ORDER BY spans DESC, label
