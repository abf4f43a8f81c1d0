SELECT 'merged' AS dataset, dataset AS source_dataset, _session_id, text, label, accept, spans, answer, annotated_at
FROM text_annotations
