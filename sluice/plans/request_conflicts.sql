-- requestIds found in two or more loadable documents, with distinct ids and sorted paths.
WITH docs AS (
    SELECT path, json_extract_string(body, '$.requestId') AS requestId,
           CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS id
    FROM image_documents
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.requestId'), 'NULL') = 'VARCHAR'
)
SELECT requestId, count(*) AS documents, count(DISTINCT id) AS distinct_ids, list_sort(list(path)) AS paths
FROM docs GROUP BY requestId HAVING count(*) > 1
