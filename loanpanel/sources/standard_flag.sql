-- Origination paths flagged non-standard when they contain the word excl.
SELECT DISTINCT path, CASE WHEN strpos(path, 'excl') > 0 THEN 'N' ELSE 'Y' END AS standard
FROM orig_lines
