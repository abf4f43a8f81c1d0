SELECT CAST(rank AS INTEGER) AS rank, market, rows FROM (
  SELECT market, COUNT(*) AS rows,
         row_number() OVER (ORDER BY COUNT(*) DESC, market ASC NULLS LAST) AS rank
  FROM product_texts GROUP BY market)
WHERE rank <= 10
ORDER BY rank
