SELECT dataset, _session_id, text, label, accept,
       list_filter(spans, lambda s: s.label = 'INGREDIENT') AS spans, answer, annotated_at
FROM text_annotations
WHERE len(list_filter(spans, lambda s: s.label = 'INGREDIENT')) > 0
