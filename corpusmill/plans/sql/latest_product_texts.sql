WITH d AS (SELECT DISTINCT * FROM product_texts),
v AS (SELECT pvid, market_id, COUNT(DISTINCT record_id) AS versions FROM d GROUP BY pvid, market_id),
b AS (
  SELECT *, row_number() OVER (PARTITION BY pvid, market_id ORDER BY updated_at DESC, record_id DESC) AS r FROM d)
SELECT b.pvid, b.market_id, b.record_id, b.gtin, b.market, b.cat_l1, b.text, b.updated_at, b.extracted_at, v.versions
FROM b JOIN v ON b.pvid = v.pvid AND b.market_id = v.market_id
WHERE b.r = 1
