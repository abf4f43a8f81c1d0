WITH top AS (
  SELECT market FROM (
    SELECT market, row_number() OVER (ORDER BY COUNT(*) DESC, market ASC NULLS LAST) AS rank
    FROM product_texts GROUP BY market)
  WHERE rank <= 10)
SELECT p.market, p.cat_l1, COUNT(*) AS rows
FROM product_texts p JOIN top t ON p.market IS NOT DISTINCT FROM t.market
GROUP BY p.market, p.cat_l1
