WITH words AS (
  SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS word
  FROM product_texts WHERE text IS NOT NULL AND text <> 'None'),
counts AS (
  SELECT word, COUNT(*) AS count FROM words
  WHERE NOT regexp_full_match(word, '\p{N}+') AND word NOT IN (
    'also', 'and', 'are', 'as', 'at', 'be', 'before', 'by', 'for', 'from', 'has', 'in', 'is', 'it', 'no', 'not', 'of',
    'on', 'once', 'or', 'that', 'the', 'this', 'to', 'with')
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count, count / MAX(count) OVER () AS weight
FROM counts ORDER BY rank LIMIT 200
