WITH r AS (
  SELECT request_id, received_at, body,
         COALESCE(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS obj
  FROM score_requests),
f AS (
  SELECT *,
    CASE WHEN obj AND json_type(body, '$.accountId') = 'VARCHAR' THEN json_extract_string(body, '$.accountId') END AS acc,
    CASE WHEN obj AND json_type(body, '$.externalUid') = 'VARCHAR' THEN json_extract_string(body, '$.externalUid') END AS ext,
    CASE WHEN obj AND json_type(body, '$.translatorLanguageCode') = 'VARCHAR'
         THEN json_extract_string(body, '$.translatorLanguageCode') END AS lang,
    CASE WHEN obj AND json_type(body, '$.texts') = 'ARRAY' THEN json_extract(body, '$.texts[*]') END AS items
  FROM r),
c AS (
  SELECT *,
    acc IS NOT NULL AND acc <> '' AS acc_ok,
    ext IS NOT NULL AND ext <> '' AS ext_ok,
    lang IS NOT NULL AND lang IN ('cs', 'en', 'fr', 'hu', 'it', 'nl', 'pl', 'ro', 'sk') AS lang_ok,
    COALESCE(items IS NOT NULL AND len(items) > 0
             AND list_bool_and(list_transform(items, lambda e: json_type(e) = 'VARCHAR' AND json_extract_string(e, '$') <> '')), false) AS texts_ok
  FROM f),
e AS (
  SELECT *,
    CASE WHEN obj THEN list_filter([CASE WHEN NOT acc_ok THEN 'accountId' END, CASE WHEN NOT ext_ok THEN 'externalUid' END,
                                    CASE WHEN NOT texts_ok THEN 'texts' END,
                                    CASE WHEN NOT lang_ok THEN 'translatorLanguageCode' END], lambda x: x IS NOT NULL)
         ELSE []::VARCHAR[] END AS errors
  FROM c)
SELECT request_id, received_at, obj AND len(errors) = 0 AS valid,
       CAST(CASE WHEN NOT obj THEN 0 WHEN len(errors) > 0 THEN 1 END AS INTEGER) AS code,
       errors,
       CASE WHEN obj AND len(errors) = 0 THEN acc END AS account_id,
       CASE WHEN obj AND len(errors) = 0 THEN ext END AS external_uid,
       CASE WHEN obj AND len(errors) = 0 THEN lang END AS language,
       CASE WHEN obj AND len(errors) = 0 THEN list_transform(items, lambda x: json_extract_string(x, '$')) END AS texts
FROM e
