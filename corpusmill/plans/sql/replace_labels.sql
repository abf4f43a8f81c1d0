WITH parsed AS (
  SELECT pvid, text,
         list_transform(list_filter(coalesce(CASE WHEN json_valid(replace(upper(label), '''', '"'))
                 AND json_type(replace(upper(label), '''', '"')) = 'ARRAY'
            THEN from_json(replace(upper(label), '''', '"'), '["VARCHAR"]') END, []::VARCHAR[]),
       lambda x: x IS NOT NULL AND x <> 'NONE'), lambda x: CASE WHEN x IN ('BAKERY', 'SNACK') THEN 'SNACK_BAKERY' ELSE x END) AS mapped
  FROM labelled_texts)
SELECT pvid, text,
       list_filter(mapped, lambda x, i: x <> 'SNACK_BAKERY' OR list_position(mapped, 'SNACK_BAKERY') = i) AS labels
FROM parsed
