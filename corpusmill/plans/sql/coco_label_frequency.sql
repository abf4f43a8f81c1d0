WITH ann AS (SELECT export_id, unnest(annotations) AS a FROM coco_exports),
cats AS (
  SELECT export_id, c.id AS category_id, MIN(c.name) AS name
  FROM (SELECT export_id, unnest(categories) AS c FROM coco_exports)
  GROUP BY export_id, c.id)
SELECT cats.name AS name, COUNT(*) AS annotations
FROM ann LEFT JOIN cats ON ann.export_id = cats.export_id AND ann.a.category_id = cats.category_id
GROUP BY cats.name
ORDER BY annotations DESC, name NULLS LAST
