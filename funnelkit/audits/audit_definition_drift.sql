WITH lines AS (
    SELECT book_id, row_no,
           max(nullif(formatted, '')) FILTER (col_no = 1) AS block,
           max(nullif(formatted, '')) FILTER (col_no = 2) AS title,
           max(nullif(formatted, '')) FILTER (col_no = 3) AS detail,
           max(formula) FILTER (col_no = 4) AS formula
    FROM sheet_cells WHERE sheet = 'scorecard'
    GROUP BY ALL
),
kpi_rows AS (
    SELECT book_id, row_no, block, coalesce(detail, '') AS detail, formula,
           coalesce(last_value(title IGNORE NULLS) OVER (PARTITION BY book_id ORDER BY row_no), '')
               AS heading
    FROM lines QUALIFY row_no >= 4 AND block IS NOT NULL
),
conditions AS (
    SELECT DISTINCT book_id, row_no, unnest(regexp_extract_all(
        regexp_replace(formula, '[$) ]', '', 'g'), '[a-z_]+![A-Z]+:[A-Z]+,[^,]*')) AS condition
    FROM kpi_rows
),
compared AS (
    SELECT book_id, r.row_no, r.block, heading, detail, min(t.row_no) AS total_row
    FROM kpi_rows r JOIN kpi_rows t USING (book_id, heading, detail)
    WHERE r.block <> 'total' AND t.block = 'total'
    GROUP BY ALL
),
wanted AS (
    SELECT r.book_id, r.row_no, condition
    FROM compared r JOIN conditions c ON c.book_id = r.book_id AND c.row_no = total_row
),
on_source AS (SELECT * FROM conditions WHERE regexp_full_match(split_part(condition, ',', 2), 'A[0-9]+')),
findings AS (
    SELECT *, 'missing' AS finding FROM (FROM wanted EXCEPT FROM conditions)
    UNION ALL SELECT *, 'extra' FROM (FROM conditions EXCEPT FROM on_source EXCEPT FROM wanted)
    UNION ALL SELECT DISTINCT book_id, row_no, '', 'source_filter' FROM wanted w
    WHERE (SELECT count(*) FROM on_source s WHERE s.book_id = w.book_id AND s.row_no = w.row_no) <> 1
)
SELECT book_id, row_no, finding, condition, block, heading, detail
FROM findings JOIN compared USING (book_id, row_no)
