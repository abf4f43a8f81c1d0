WITH boxes AS (SELECT unnest(label) AS bx FROM image_annotations)
SELECT label, boxes FROM (
  SELECT bx.label AS label, COUNT(*) AS boxes FROM boxes WHERE bx.label IS NOT NULL GROUP BY bx.label
  UNION ALL
  SELECT NULL::VARCHAR AS label, COUNT(*) AS boxes FROM boxes)
ORDER BY boxes DESC, label
