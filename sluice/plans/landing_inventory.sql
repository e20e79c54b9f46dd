-- Landed files, empty files and bytes per folder and lower-cased extension.
SELECT regexp_extract(path, '^(.*/)', 1) AS folder,
       CASE WHEN contains(name, '.') THEN lower(split_part(name, '.', -1)) ELSE '' END AS extension,
       count(*) AS files, count(*) FILTER (WHERE length = 0) AS empty_files, sum(length) AS bytes
FROM image_files GROUP BY 1, 2
