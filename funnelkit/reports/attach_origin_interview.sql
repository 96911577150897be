SELECT setting_id, interview_id, held_at, (set_at::DATE - held_at::DATE)::INT AS days_since,
       CASE WHEN interview_id IS NULL THEN 'no_origin' WHEN interview_at IS NULL THEN 'missing'
            WHEN interview_at::DATE = held_at::DATE THEN 'same' ELSE 'differs' END AS typed_date
FROM negotiations n
LEFT JOIN (SELECT * FROM interviews WHERE kind IS DISTINCT FROM 0) i
    ON i.candidate_id = n.candidate_id AND held_at <= set_at
QUALIFY row_number() OVER (PARTITION BY setting_id ORDER BY held_at DESC, interview_id DESC) = 1
