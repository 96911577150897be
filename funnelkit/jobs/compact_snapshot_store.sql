WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS snapshot_month FROM proposals),
kept AS (
    SELECT * FROM months
    QUALIFY row_number() OVER (ORDER BY snapshot_month DESC) <= 2 OR snapshot_month = DATE '2025-09-01'
)
SELECT snapshot_month, proposals.* EXCLUDE (loaded_at)
FROM kept JOIN proposals ON date_trunc('month', loaded_at) <= snapshot_month
QUALIFY row_number() OVER (PARTITION BY snapshot_month, proposal_id ORDER BY version DESC) = 1
