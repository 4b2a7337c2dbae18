-- include: _replay
SELECT previous_user_id, new_user_id, count(*) AS transfers,
       count(*) FILTER (WHERE reason = 'Priority credit (immediate or payment increase)') AS priority_credit,
       count(*) FILTER (WHERE reason = 'Higher priority payment method') AS higher_priority,
       count(*) FILTER (WHERE reason = 'Ownership reassigned') AS reassigned
FROM hist WHERE action = 'UPDATE' AND previous_user_id <> new_user_id
GROUP BY previous_user_id, new_user_id
