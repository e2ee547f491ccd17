-- File counts, JSON files, bytes and newest change per landing-zone folder.
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE path LIKE '%.json') AS BIGINT) AS json_files,
       CAST(sum(length) AS BIGINT) AS bytes, max(timezone('UTC', modification_time)) AS newest
FROM zone_files GROUP BY 1
