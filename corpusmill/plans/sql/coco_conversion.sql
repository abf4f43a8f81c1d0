WITH img AS (SELECT export_id, unnest(images) AS i FROM coco_exports),
ann AS (
  SELECT export_id, pos, annotations[pos] AS a
  FROM (SELECT export_id, annotations, unnest(range(1, len(annotations) + 1)) AS pos FROM coco_exports)),
cats AS (
  SELECT export_id, c.id AS category_id, MIN(c.name) AS name
  FROM (SELECT export_id, unnest(categories) AS c FROM coco_exports)
  GROUP BY export_id, c.id),
boxes AS (
  SELECT ann.export_id, ann.a.image_id AS image_id, ann.pos,
         {'label': cats.name, 'topX': ann.a.bbox[1], 'topY': ann.a.bbox[2],
          'bottomX': ann.a.bbox[1] + ann.a.bbox[3], 'bottomY': ann.a.bbox[2] + ann.a.bbox[4]} AS box
  FROM ann LEFT JOIN cats ON ann.export_id = cats.export_id AND ann.a.category_id = cats.category_id),
per AS (SELECT export_id, image_id, list(box ORDER BY pos) AS label FROM boxes GROUP BY export_id, image_id)
SELECT img.export_id, img.i.id AS image_id,
       'images/' || array_to_string(string_split(img.i.coco_url, '/')[4:], '/') AS image_url,
       img.i.width AS image_width, img.i.height AS image_height,
       COALESCE(per.label, []) AS label,
       list_transform(COALESCE(per.label, []), lambda x: 1.0) AS label_confidence
FROM img LEFT JOIN per ON img.export_id = per.export_id AND img.i.id = per.image_id
