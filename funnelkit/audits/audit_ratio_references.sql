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
ratios AS (
    SELECT *, lower(replace(replace(formula, '$', ''), ' ', '')) AS bare FROM kpi_rows
    WHERE regexp_full_match(bare, '=arrayformula\([a-z]+\d+:[a-z]+\d+/[a-z]+\d+:[a-z]+\d+\)')
),
operands AS (
    SELECT *, try_cast(regexp_extract_all(bare, '\d+')[place] AS BIGINT) AS target_row,
           CASE WHEN detail = 'per agent' THEN [heading, '', 'headcount', '']
                WHEN heading = 'share'
                    THEN ['settings (people)', 'same quarter', 'interviews held', 'new']
                WHEN heading LIKE 'setting rate (%)'
                    THEN ['settings' || heading[13:], if(detail = 'new setting rate', 'new', ''),
                          'interviews booked', '']
                WHEN heading = 'settings per person'
                    THEN ['settings (cases)', detail, 'settings (people)', detail]
                WHEN heading = 'close rate' THEN ['deals', detail, 'settings (cases)', detail]
           END AS implied
    FROM ratios, (VALUES ('numerator', 1), ('denominator', 3)) sides(operand, place)
),
resolved AS (
    SELECT o.*, t.block AS target_block, t.heading AS target_heading, t.detail AS target_detail
    FROM operands o LEFT JOIN kpi_rows t ON t.book_id = o.book_id AND t.row_no = target_row
),
first_totals AS (
    SELECT book_id, heading, detail, min(row_no) AS total_row
    FROM kpi_rows WHERE block = 'total' GROUP BY ALL
)
SELECT r.book_id, r.row_no, r.operand, r.block, r.heading, r.detail, r.target_row,
       CASE WHEN r.target_block IS NULL THEN 'no_target'
            WHEN r.target_block <> if(r.target_heading = 'headcount', 'total', r.block)
                THEN 'wrong_block'
            WHEN r.target_heading <> r.implied[r.place] THEN 'wrong_heading'
            WHEN r.target_detail <> r.implied[r.place + 1] THEN 'wrong_detail'
            ELSE 'ok'
       END AS finding,
       r.target_heading = t.target_heading AND r.target_detail = t.target_detail AS like_total
FROM resolved r LEFT JOIN first_totals USING (book_id, heading, detail)
LEFT JOIN resolved t ON t.book_id = r.book_id AND t.row_no = total_row AND t.operand = r.operand
