-- Quarters of a folder that lack their origination or performance file.
WITH named AS (
    SELECT path,
           regexp_extract(path, '^(.*/)', 1) AS folder,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landing_files
), data AS (
    SELECT path, folder, name, strpos(name, '.txt') AS pos
    FROM named
    WHERE strpos(name, '.txt') > 0
), pairs AS (
    SELECT folder,
           substr(name, pos - 6, 6) AS quarter,
           max(CASE WHEN strpos(substr(name, 2), 'time') = 0 THEN path END) AS static_path,
           max(CASE WHEN strpos(substr(name, 2), 'time') > 0 THEN path END) AS monthly_path
    FROM data
    GROUP BY 1, 2
)
SELECT folder, quarter,
       CASE WHEN static_path IS NULL THEN 'static' ELSE 'monthly' END AS missing,
       coalesce(static_path, monthly_path) AS present_path
FROM pairs
WHERE static_path IS NULL OR monthly_path IS NULL
