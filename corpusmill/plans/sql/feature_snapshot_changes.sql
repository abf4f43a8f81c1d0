WITH old AS (
  SELECT pvid, market_id, max_by(struct_pack(t := text), struct_pack(u := updated_at, r := record_id)).t AS text
  FROM product_texts WHERE extracted_at < TIMESTAMPTZ '2023-06-01 00:00:00+00' GROUP BY pvid, market_id),
new AS (
  SELECT pvid, market_id, max_by(struct_pack(t := text), struct_pack(u := updated_at, r := record_id)).t AS text
  FROM product_texts WHERE extracted_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY pvid, market_id)
SELECT pvid, market_id,
       CASE WHEN old.text IS NULL THEN 'added' WHEN new.text IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.text AS old_text, new.text AS new_text
FROM old FULL JOIN new USING (pvid, market_id)
WHERE old.text IS DISTINCT FROM new.text
