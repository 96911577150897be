WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
single_outreach AS (SELECT DISTINCT * FROM outreach),
weeks AS (SELECT * FROM report_periods WHERE kind = 'week'
          AND start_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-30'),
routes(ownership, prefix) AS (VALUES ('自', 'own_'), ('他', 'other_')),
activity AS (
    SELECT agent_id, 'own_interviews' AS kpi, held_at AS event_at FROM interviews WHERE kind = 1
    UNION ALL SELECT agent_id, 'outreach', created_at FROM single_outreach
    UNION ALL SELECT agent_id, prefix || 'matchings', requested_at
        FROM single_matchings JOIN routes USING (ownership)
        WHERE status_reason IS DISTINCT FROM '#反響承認#'
    UNION ALL SELECT agent_id, prefix || 'approvals', judged_at
        FROM current_proposals JOIN routes USING (ownership)
        WHERE judgement = 1 AND coalesce(response_id, '') = ''
    UNION ALL SELECT agent_id, prefix || 'proposals', client_status_at
        FROM current_proposals JOIN routes USING (ownership)
        WHERE client_status <> '' AND coalesce(response_id, '') = ''
    UNION ALL SELECT agent_id, prefix || 'settings', set_at
        FROM negotiations JOIN routes USING (ownership)
        WHERE prefix = 'other_' OR coalesce(response_tag, '') = ''
    UNION ALL SELECT agent_id, 'responses', judged_at FROM current_proposals
        WHERE judgement IS NOT NULL AND response_id <> ''
    UNION ALL SELECT agent_id, 'response_proposals', client_status_at FROM current_proposals
        WHERE client_status <> '' AND response_id <> ''
    UNION ALL SELECT agent_id, 'response_settings', set_at FROM negotiations
        WHERE response_tag = '#反響承認#'
),
actuals AS (
    SELECT agent_id, period_id, kpi, date_trunc('month', start_date)::DATE AS month_start,
           count(*) AS actual
    FROM activity JOIN weeks ON event_at::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
),
entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
plan_rows AS (
    SELECT owner_level, agent_id, unit, period_id, kpi, coalesce(plan_value, 0) AS planned
    FROM kpi_plans JOIN weeks ON period_label = label AND plan_year = year(start_date)
    WHERE regexp_full_match(kpi, '(own|other)_(matchings|approvals|proposals|settings)'
        || '|own_interviews|outreach|responses|response_(proposals|settings)')
),
personal AS (
    SELECT agent_id, period_id, kpi, actual, 0 AS planned FROM actuals
    UNION ALL SELECT agent_id, period_id, kpi, 0, planned FROM plan_rows WHERE owner_level = 'person'
),
members AS (
    SELECT level,
           coalesce(nullif(CASE level WHEN 'team' THEN team WHEN 'section' THEN section ELSE 'all' END,
                           ''), 'unassigned') AS unit,
           period_id, kpi, sum(actual) AS actual, sum(planned) AS planned
    FROM personal LEFT JOIN entries USING (agent_id),
         (VALUES ('team'), ('section'), ('company')) levels(level)
    GROUP BY ALL
),
stated AS (
    SELECT owner_level AS level,
           if(owner_level = 'company', 'all', coalesce(nullif(unit, ''), 'unassigned')) AS unit,
           period_id, kpi, sum(planned) AS planned
    FROM plan_rows WHERE owner_level IN ('team', 'section', 'company')
    GROUP BY 1, 2, 3, 4
),
counts AS (
    SELECT 'weekly_' || level AS sheet, false AS is_role, unit, period_id, kpi,
           [coalesce(actual, 0), coalesce(stated.planned, members.planned)] AS pair
    FROM members FULL JOIN stated USING (level, unit, period_id, kpi)
    UNION ALL
    SELECT 'weekly_company', true, coalesce(nullif(role, ''), 'unassigned'), period_id, kpi,
           [sum(actual), sum(planned)]
    FROM personal LEFT JOIN entries USING (agent_id) GROUP BY ALL
),
owners AS (
    SELECT sheet, is_role, unit FROM counts
    UNION SELECT 'weekly_team', false, coalesce(nullif(team, ''), 'unassigned') FROM entries
    UNION SELECT 'weekly_section', false, coalesce(nullif(section, ''), 'unassigned') FROM entries
    UNION SELECT 'weekly_company', false, 'all'
),
blocks AS (
    SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY is_role, unit) AS place,
           3 + (place - 1) * (12 + (SELECT count(*) FROM weeks)) AS head_row
    FROM owners
),
months AS (
    SELECT m, count(period_id) FILTER (month(start_date) <= m) AS weeks_so_far,
           count(period_id) AS all_weeks, list(period_id) FILTER (month(start_date) = m) AS period_ids
    FROM (VALUES (7), (8), (9)) numbers(m) LEFT JOIN weeks ON true GROUP BY m
),
lines(line, labels, period_ids, is_average) AS (
    SELECT 1 + row_number() OVER (ORDER BY start_date, period_id) + 2 * (month(start_date) - 7),
           [strftime(start_date, '%Y/%m/%d'), strftime(end_date, '%Y/%m/%d'), label], [period_id], false
    FROM weeks
    UNION ALL SELECT 2 + weeks_so_far + 2 * (m - 7), [], period_ids, false FROM months
    UNION ALL SELECT all_weeks + m + 2, ['', '', m || '月'], period_ids, true FROM months
),
figures(pair_no, figure, numerator, divisor) AS (VALUES
    (0, 'own_interviews', NULL, NULL), (1, 'own_matchings', NULL, NULL),
    (2, 'own_approvals', NULL, NULL), (3, 'own_proposals', NULL, NULL), (4, 'own_settings', NULL, NULL),
    (5, 'rate_matching_approval', 'own_approvals', 'own_matchings'),
    (6, 'rate_approval_proposal', 'own_proposals', 'own_approvals'),
    (7, 'rate_proposal_setting', 'own_settings', 'own_proposals'),
    (8, 'rate_interview_setting', 'own_settings', 'own_interviews'),
    (9, 'outreach', NULL, NULL), (10, 'responses', NULL, NULL), (11, 'response_proposals', NULL, NULL),
    (12, 'response_settings', NULL, NULL), (13, 'other_matchings', NULL, NULL),
    (14, 'other_approvals', NULL, NULL), (15, 'other_proposals', NULL, NULL),
    (16, 'other_settings', NULL, NULL)
),
grid AS (SELECT *, 5 + 2 * pair_no + side AS col_no FROM figures, (VALUES (1), (2)) sides(side)),
sums AS (
    SELECT sheet, is_role, unit, line, col_no,
           sum(pair[side]) FILTER (kpi = coalesce(numerator, figure)) AS above,
           sum(if(divisor IS NULL, (pair[side] > 0)::INT, pair[side]))
               FILTER (kpi = coalesce(divisor, figure)) AS below
    FROM counts JOIN (SELECT line, unnest(period_ids) AS period_id FROM lines) USING (period_id)
    JOIN grid ON kpi IN (figure, numerator, divisor) GROUP BY ALL
),
quotients AS (
    SELECT sheet, head_row + line AS row_no, col_no, divisor IS NOT NULL AS is_rate, is_average,
           coalesce(above, 0) AS n, nullif(below, 0) AS d,
           (abs(n) * if(is_rate, 2000, 20) + abs(d)) // (2 * abs(d)) AS tenths
    FROM (FROM blocks, lines, grid) LEFT JOIN sums USING (sheet, is_role, unit, line, col_no)
    WHERE NOT (is_rate AND is_average)
),
cells AS (
    SELECT sheet, row_no, col_no,
           if(is_rate OR is_average,
              coalesce(if(tenths > 0 AND n * d < 0, '-', '') || tenths // 10 || '.' || tenths % 10
                       || if(is_rate, '%', ''), '-'),
              n::VARCHAR) AS formatted,
           if(is_rate OR is_average, n / d, n) AS amount
    FROM quotients
    UNION ALL
    SELECT sheet, head_row + line, unnest([1, 2, 3]), unnest(labels), NULL FROM blocks, lines
    UNION ALL
    SELECT sheet, head_row, unnest([1, 2]), unnest([place::VARCHAR, unit]), NULL FROM blocks
    UNION ALL
    SELECT 'weekly_' || level, unnest([1, 2]), col_no,
           unnest([if(side = 1, figure, ''), if(side = 1, '実', '予')]), NULL
    FROM grid, (VALUES ('team'), ('section'), ('company')) levels(level)
)
SELECT * FROM cells WHERE formatted <> ''
