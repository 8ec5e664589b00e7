-- Data files that arrived after the job's default time (2022-01-04 00:00 UTC), none loaded yet.
WITH named AS (
    SELECT path, bytes, arrived,
           regexp_extract(path, '^(.*/)', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landing_files
)
SELECT path,
       folder,
       substr(name, strpos(name, '.txt') - 6, 6) AS quarter,
       CASE WHEN strpos(substr(name, 2), 'time') > 0 THEN 'monthly' ELSE 'static' END AS role,
       bytes,
       arrived
FROM named
WHERE strpos(name, '.txt') > 0
  AND arrived > TIMESTAMPTZ '2022-01-04 00:00:00+00'
