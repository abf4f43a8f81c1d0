WITH known AS (
  SELECT DISTINCT language, unnest(regexp_extract_all(lower(text), '\p{L}{2,}')) AS word FROM language_samples),
deliveries AS (SELECT DISTINCT row_id, market, text FROM market_deliveries),
words AS (SELECT row_id, unnest(regexp_extract_all(lower(text), '\p{L}{2,}')) AS word FROM deliveries),
scores AS (SELECT row_id, language, COUNT(*) AS n FROM words JOIN known USING (word) GROUP BY row_id, language),
best AS (SELECT row_id, MAX(n) AS n FROM scores GROUP BY row_id),
winners AS (
  SELECT row_id, CASE WHEN COUNT(*) = 1 THEN MIN(language) END AS language
  FROM scores JOIN best USING (row_id, n) GROUP BY row_id)
SELECT market, language, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY market) AS share
FROM deliveries LEFT JOIN winners USING (row_id) GROUP BY market, language
