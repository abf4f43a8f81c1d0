WITH runs AS (SELECT DISTINCT run_id FROM model_scores ORDER BY run_id LIMIT 2),
decided AS (
  SELECT pvid, run_id, list_filter(map_entries(cats), lambda e: e.value IS NOT NULL) AS entries,
         list_distinct(list_filter(coalesce(ents, []), lambda s: s IS NOT NULL)) AS spans
  FROM model_scores),
named AS (
  SELECT pvid, run_id, spans, lower(entries[list_position(
    list_transform(entries, lambda e: e.value), list_max(list_transform(entries, lambda e: e.value)))].key) AS category
  FROM decided),
both_runs AS (
  SELECT o.pvid, o.category AS old_category, n.category AS new_category,
         list_sort(list_filter(o.spans, lambda s: NOT list_contains(n.spans, s))) AS lost,
         list_sort(list_filter(n.spans, lambda s: NOT list_contains(o.spans, s))) AS gained
  FROM named o JOIN named n ON o.pvid = n.pvid
  WHERE o.run_id = (SELECT MIN(run_id) FROM runs) AND n.run_id = (SELECT MAX(run_id) FROM runs) AND o.run_id < n.run_id)
SELECT * FROM both_runs
WHERE old_category IS DISTINCT FROM new_category OR len(lost) + len(gained) > 0
