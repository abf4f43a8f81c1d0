SELECT item, COUNT(*) AS count
FROM (SELECT unnest(ingredient) AS item FROM entity_truth)
GROUP BY item
ORDER BY count DESC, item
