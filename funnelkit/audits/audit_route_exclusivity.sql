WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
marked AS (
    SELECT DISTINCT 'matchings' AS fact, matching_id AS record_id, ownership,
           status_reason IS NOT DISTINCT FROM '#反響承認#' AS in_response,
           NOT in_response AS may_be_own, NOT in_response AS may_be_other
    FROM matchings
    UNION ALL
    SELECT 'proposals', proposal_id, ownership, coalesce(response_id, '') <> '' AS in_response,
           NOT in_response, NOT in_response
    FROM current_proposals
    UNION ALL
    SELECT 'negotiations', setting_id, ownership, response_tag IS NOT DISTINCT FROM '#反響承認#',
           coalesce(response_tag, '') = '', true
    FROM negotiations
)
SELECT fact, record_id, coalesce(ownership = '自', false) AND may_be_own AS in_own, in_response,
       coalesce(ownership = '他', false) AND may_be_other AS in_other,
       in_own::INT + in_response::INT + in_other::INT AS routes
FROM marked WHERE routes <> 1
