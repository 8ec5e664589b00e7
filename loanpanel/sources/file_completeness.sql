-- Listed size of every data file against the bytes of its received lines.
WITH received AS (
    SELECT path, count(*) AS n_lines, sum(strlen(line) + 1) AS n_bytes
    FROM (SELECT path, line FROM orig_lines UNION ALL SELECT path, line FROM perf_lines)
    GROUP BY path
)
SELECT f.path,
       f.bytes AS listed_bytes,
       coalesce(r.n_lines, 0) AS received_lines,
       coalesce(r.n_bytes, 0) AS received_bytes,
       f.bytes = coalesce(r.n_bytes, 0) AS complete
FROM landing_files f
LEFT JOIN received r USING (path)
WHERE strpos(regexp_extract(f.path, '([^/]*)$', 1), '.txt') > 0
