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
judged AS (
    SELECT *, coalesce(implied[place], target_heading) AS wanted_heading,
           coalesce(implied[place + 1], target_detail) AS wanted_detail,
           if(wanted_heading = 'headcount', 'total', block) AS home,
           NOT coalesce(target_block = home AND target_heading = wanted_heading
                        AND target_detail = wanted_detail, false) AS is_faulty,
           string_split(formula, '/')[(place + 1) // 2] AS side
    FROM resolved
),
aimed AS (
    SELECT *, (SELECT min(k.row_no) FROM kpi_rows k
               WHERE k.book_id = j.book_id AND k.block = home AND k.heading = wanted_heading
                 AND k.detail = wanted_detail) AS right_row
    FROM judged j
)
SELECT book_id, row_no, block, heading, detail, (count(*) FILTER (is_faulty))::INT AS faulty_operands,
       CASE WHEN faulty_operands = 0 THEN 'ok'
            WHEN bool_or(is_faulty AND right_row IS NULL) THEN 'unresolved' ELSE 'repaired'
       END AS outcome,
       formula AS old_formula,
       if(outcome = 'repaired',
          string_agg(if(is_faulty, regexp_replace(side, '\d([$ ]*\d)*', right_row::VARCHAR, 'g'), side),
                     '/' ORDER BY place),
          formula) AS new_formula
FROM aimed GROUP BY book_id, row_no, block, heading, detail, formula
