SELECT accept[1] AS label, COUNT(*) AS records
FROM text_annotations WHERE accept[1] IS NOT NULL
GROUP BY accept[1]
ORDER BY records DESC, label
