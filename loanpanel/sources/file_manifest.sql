-- Data files of each folder paired by quarter: origination and performance path.
WITH named AS (
    SELECT path,
           regexp_extract(path, '^(.*/)', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landing_files
), data AS (
    SELECT path, folder, name, strpos(name, '.txt') AS pos
    FROM named
    WHERE strpos(name, '.txt') > 0
)
SELECT folder,
       substr(name, pos - 6, 6) AS quarter,
       max(CASE WHEN strpos(substr(name, 2), 'time') = 0 THEN path END) AS static_path,
       max(CASE WHEN strpos(substr(name, 2), 'time') > 0 THEN path END) AS monthly_path
FROM data
GROUP BY 1, 2
