WITH t AS (SELECT text FROM product_texts WHERE text IS NOT NULL AND text <> 'None')
SELECT 'chars' AS measure, CAST(floor(length(text) / 50) * 50 AS INTEGER) AS bin_start, COUNT(*) AS rows
FROM t GROUP BY 2
UNION ALL
SELECT 'words' AS measure, CAST(floor(len(string_split(text, ' ')) / 5) * 5 AS INTEGER) AS bin_start, COUNT(*) AS rows
FROM t GROUP BY 2
