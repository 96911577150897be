WITH lists AS (
    SELECT ['partner', 'in_house', 'ads', 'hr_referral', 'directory', 'other'] AS sources,
           ['自', '他'] AS ownerships, ['regular', '半常勤'] AS classes
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
coded(table_name, column_name, value, known) AS (
    SELECT 'interviews', 'source', source, sources FROM interviews, lists
    UNION ALL SELECT 'matchings', 'status_reason', status_reason,
                     ['#反響承認#', '#自動承認#', '#期限満了#'] FROM single_matchings
    UNION ALL SELECT 'matchings', 'ownership', ownership, ownerships FROM single_matchings, lists
    UNION ALL SELECT 'proposals', 'ownership', ownership, ownerships FROM current_proposals, lists
    UNION ALL SELECT 'negotiations', 'source', source, sources FROM negotiations, lists
    UNION ALL SELECT 'negotiations', 'grade', grade, ['A', 'B', 'C'] FROM negotiations
    UNION ALL SELECT 'negotiations', 'response_tag', response_tag, ['#反響承認#'] FROM negotiations
    UNION ALL SELECT 'negotiations', 'ownership', ownership, ownerships FROM negotiations, lists
    UNION ALL SELECT 'deals', 'source', source, sources FROM deals, lists
    UNION ALL SELECT 'negotiations', 'staff_class', staff_class, classes FROM negotiations, lists
    UNION ALL SELECT 'deals', 'staff_class', staff_class, classes FROM deals, lists
    UNION ALL SELECT 'staff', 'role', role,
                     ['ミドル候A', 'ミドル候B', 'ミドル企業', 'フロント', 'サポート'] FROM staff
),
strays AS (
    SELECT *, count(*) AS row_count,
           lower(array_to_string(
               [if(unicode(c) BETWEEN 65281 AND 65374, chr(greatest(unicode(c) - 65248, 33)), c)
                FOR c IN regexp_extract_all(value, '[^\s\p{Z}]')], '')) AS folded
    FROM coded WHERE value <> '' AND NOT list_contains(known, value)
    GROUP BY 1, 2, 3, 4
)
SELECT table_name, column_name, value, [code FOR code IN known IF lower(code) = folded][1] AS meant,
       row_count
FROM strays
