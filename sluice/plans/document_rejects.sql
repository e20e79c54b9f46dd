-- Metadata files that cannot be loaded: not a JSON object, or no string requestId.
SELECT path,
       CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            ELSE 'no_request_id' END AS reason
FROM image_documents
WHERE NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT'
   OR coalesce(json_type(body, '$.requestId'), 'NULL') <> 'VARCHAR'
