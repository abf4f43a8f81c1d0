SELECT pvid, run_id,
       lower(list_reduce(map_entries(cats), lambda a, b: CASE WHEN b.value > a.value THEN b ELSE a END).key) AS multiclass,
       list_transform(list_filter(map_entries(cats), lambda e: e.value >= 0.505), lambda e: lower(e.key)) AS multilabel
FROM model_scores
WHERE cats IS NOT NULL AND cardinality(cats) > 0
