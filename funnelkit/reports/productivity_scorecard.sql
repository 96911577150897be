WITH quarters AS (SELECT * FROM report_periods WHERE kind = 'quarter'),
calendar AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT least(date_trunc('quarter', min(start_date)), DATE '2026-07-01') AS first_day,
                 greatest(max(end_date), DATE '2026-08-18') AS last_day FROM quarters)
),
ordinals AS (
    SELECT day, sum(is_open::INT) OVER (PARTITION BY date_trunc('quarter', day) ORDER BY day) AS n
    FROM (SELECT day, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open
        FROM calendar)
),
counted_days AS (
    SELECT period_id, start_date, end_date, day
    FROM quarters JOIN ordinals ON day BETWEEN start_date AND end_date
    WHERE n <= (SELECT n FROM ordinals WHERE day = DATE '2026-08-18')
),
case_rows AS (
    SELECT *, interview_at::DATE BETWEEN start_date AND end_date AS same
    FROM negotiations JOIN counted_days ON set_at::DATE = day WHERE valid = 1
),
records AS (
    SELECT 'cases' AS population, period_id, source, kind, sides, same,
           staff_class IS DISTINCT FROM '半常勤' AS eligible FROM case_rows
    UNION ALL BY NAME
    (SELECT 'people' AS population, period_id, source, kind, sides, same FROM case_rows
     WHERE candidate_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY period_id, candidate_id ORDER BY set_at, setting_id) = 1)
    UNION ALL BY NAME
    (SELECT 'companies' AS population, period_id, source FROM case_rows
     WHERE company_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY period_id, company_id ORDER BY set_at, setting_id) = 1)
    UNION ALL BY NAME
    SELECT 'booked' AS population, period_id, source
    FROM interviews JOIN counted_days ON booked_at::DATE = day
    UNION ALL BY NAME
    SELECT 'held' AS population, period_id, source, kind
    FROM interviews JOIN counted_days ON held_at::DATE = day WHERE kind IS DISTINCT FROM 0
    UNION ALL BY NAME
    SELECT 'deals' AS population, period_id, source, kind, sides, base_salary,
           (staff_class IS DISTINCT FROM '半常勤') AND (sides IS DISTINCT FROM 0) AS eligible
    FROM deals JOIN counted_days ON closed_at::DATE = day
),
counts AS (
    SELECT q.period_id, block,
           count(*) FILTER (population = 'booked') AS booked,
           count(*) FILTER (population = 'held') AS held,
           count(*) FILTER (population = 'held' AND kind = 1) AS held_new,
           count(*) FILTER (population = 'held' AND kind = 2) AS held_reneg,
           count(*) FILTER (population = 'cases' AND (block <> 'total' OR eligible)) AS cases,
           count(*) FILTER (population = 'cases' AND kind IN (0, 1)) AS cases_new,
           count(*) FILTER (population = 'people') AS people,
           count(*) FILTER (population = 'people' AND kind IS DISTINCT FROM 2) AS people_new,
           count(*) FILTER (population = 'companies') AS companies,
           count(*) FILTER (population = 'deals' AND (block <> 'total' OR eligible)) AS deals,
           count(*) FILTER (population = 'deals' AND kind IS DISTINCT FROM 2) AS deals_new,
           count(*) FILTER (population = 'cases' AND kind = 2) AS cases_reneg,
           count(*) FILTER (population = 'cases' AND sides = 1) AS cases_one,
           count(*) FILTER (population = 'people' AND kind = 2) AS people_reneg,
           count(*) FILTER (population = 'people' AND sides = 1) AS people_one,
           count(*) FILTER (population = 'deals' AND kind = 2) AS deals_reneg,
           count(*) FILTER (population = 'deals' AND sides = 1) AS deals_one,
           count(*) FILTER (population = 'cases' AND sides = 2) AS cases_two,
           count(*) FILTER (population = 'deals' AND sides = 2) AS deals_two,
           count(*) FILTER (population = 'cases' AND same) AS cases_same,
           count(*) FILTER (population = 'people' AND same) AS people_same,
           avg(base_salary) AS avg_salary
    FROM (SELECT period_id, unnest(['total', 'partner', 'in_house', 'ads', 'hr_referral', 'directory', 'other']) AS block
          FROM quarters) q
    LEFT JOIN records r ON r.period_id = q.period_id AND (block = 'total' OR block = source)
    GROUP BY ALL
)
SELECT period_id, block, if(block = 'total', agents, NULL) AS headcount,
       booked, booked / nullif(agents, 0) AS booked_per_agent,
       held, held / nullif(agents, 0) AS held_per_agent, held_new, held_reneg,
       cases, cases / nullif(agents, 0) AS cases_per_agent,
       cases_new, cases_reneg, cases_one, cases_two, cases_same,
       people, people / nullif(agents, 0) AS people_per_agent,
       people_new, people_reneg, people_one, people_same,
       people_same / nullif(held_new, 0) AS same_share,
       companies, companies / nullif(agents, 0) AS companies_per_agent,
       cases / nullif(booked, 0) AS cases_set_rate,
       cases_new / nullif(booked, 0) AS cases_new_set_rate,
       people / nullif(booked, 0) AS people_set_rate,
       people_new / nullif(booked, 0) AS people_new_set_rate,
       cases / nullif(people, 0) AS cases_per_person,
       cases_new / nullif(people_new, 0) AS cases_new_per_person,
       cases_reneg / nullif(people_reneg, 0) AS cases_reneg_per_person,
       deals, deals / nullif(agents, 0) AS deals_per_agent,
       deals_new, deals_reneg, deals_one, deals_two,
       deals / nullif(cases, 0) AS deals_close_rate,
       deals_new / nullif(cases_new, 0) AS deals_new_close_rate,
       deals_reneg / nullif(cases_reneg, 0) AS deals_reneg_close_rate,
       avg_salary
FROM counts, (SELECT count(DISTINCT agent_id) AS agents FROM staff WHERE starts_with(role, 'ミドル'))
