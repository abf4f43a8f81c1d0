SELECT 'session' AS kind, _session_id AS value, COUNT(text) AS texts
FROM text_annotations WHERE _session_id IS NOT NULL GROUP BY _session_id
UNION ALL
SELECT 'label' AS kind, label AS value, COUNT(text) AS texts
FROM text_annotations WHERE label IS NOT NULL GROUP BY label
