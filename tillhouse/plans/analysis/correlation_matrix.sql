WITH names AS (SELECT field_name FROM fields WHERE kind IN ('text', 'number') AND place > 1),
measured AS (
    SELECT a.field_name AS col_a, b.field_name AS col_b, corr(a.value, b.value) AS r
    FROM variables a JOIN variables b USING (file_name, line_no)
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT col_a, col_b, r
FROM (SELECT * FROM names a(col_a), names b(col_b)) LEFT JOIN measured USING (col_a, col_b)
