SELECT s.slot_id, s.company_id, count(e.slot_id) AS existing_slots,
       count(*) FILTER (e.filled_by_us) AS our_slots,
       (s.new_points::HUGEINT * our_slots // greatest(existing_slots, 1))::BIGINT AS repeat_points
FROM partner_slots s
LEFT JOIN partner_slots e ON e.company_id = s.company_id AND e.opened_on < s.opened_on
GROUP BY s.slot_id, s.company_id, s.new_points
