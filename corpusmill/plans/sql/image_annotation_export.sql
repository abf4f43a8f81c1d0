WITH t AS (
  SELECT *, list_filter(range(1, LEAST(len(label), len(label_confidence)) + 1),
                        lambda i: label[i].label IN ('bottle', 'can', 'box', 'jar', 'pouch', 'front_label', 'logo', 'barcode', 'price_tag', 'lid', 'carton', 'nutrition_panel')) AS idx
  FROM image_annotations WHERE label IS NOT NULL)
SELECT image_url, list_transform(idx, lambda i: label[i]) AS label,
       list_transform(idx, lambda i: label_confidence[i]) AS label_confidence, image_width, image_height
FROM t
WHERE len(idx) > 0
