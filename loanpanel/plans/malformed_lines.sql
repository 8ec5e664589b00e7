-- Lines whose field count, counting pipes outside quoted segments, differs from the layout's.
WITH widths AS (
    SELECT layout, count(DISTINCT pos) AS want
    FROM field_rules
    WHERE NOT derived
    GROUP BY layout
), lines AS (
    SELECT 'orig' AS layout, path, line_no, line FROM orig_lines
    UNION ALL
    SELECT 'perf' AS layout, path, line_no, line FROM perf_lines
), counted AS (
    SELECT l.layout, l.path, l.line_no, l.line, w.want,
           1 + length(regexp_replace(l.line, '"[^"]*"', '', 'g'))
             - length(replace(regexp_replace(l.line, '"[^"]*"', '', 'g'), '|', '')) AS n_fields
    FROM lines l JOIN widths w USING (layout)
)
SELECT layout, path, line_no, CAST(n_fields AS INTEGER) AS n_fields, line
FROM counted
WHERE n_fields <> want
