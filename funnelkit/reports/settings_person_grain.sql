SELECT candidate_id, date_trunc('quarter', set_at)::DATE AS quarter_start,
       count(*) OVER person AS cases, setting_id, set_at, source,
       kind IS DISTINCT FROM 2 AS is_new, sides IS NOT DISTINCT FROM 1 AS one_sided,
       coalesce(date_trunc('quarter', interview_at) = date_trunc('quarter', set_at), false)
           AS same_quarter
FROM negotiations
WHERE valid = 1 AND candidate_id IS NOT NULL AND set_at IS NOT NULL
WINDOW person AS (PARTITION BY candidate_id, date_trunc('quarter', set_at))
QUALIFY row_number() OVER (person ORDER BY set_at, setting_id) = 1
