-- include: _replay
SELECT d.batch_date, d.promises,
       coalesce(w.payments_won, 0) AS payments_won, coalesce(w.credit_wins, 0) AS credit_wins,
       coalesce(h.inserted, 0) AS inserted, coalesce(h.updated, 0) AS updated,
       coalesce(h.owner_changes, 0) AS owner_changes, coalesce(h.priority_credit, 0) AS priority_credit,
       coalesce(h.higher_priority, 0) AS higher_priority, coalesce(h.reassigned, 0) AS reassigned
FROM (SELECT batch_date, count(*) AS promises FROM bp GROUP BY batch_date) d
LEFT JOIN (SELECT batch_date, count(*) AS payments_won, count(*) FILTER (WHERE credit) AS credit_wins
           FROM win GROUP BY batch_date) w ON w.batch_date = d.batch_date
LEFT JOIN (SELECT batch_date, count(*) FILTER (WHERE action = 'INSERT') AS inserted,
                  count(*) FILTER (WHERE action = 'UPDATE') AS updated,
                  count(*) FILTER (WHERE action = 'UPDATE' AND previous_user_id <> new_user_id) AS owner_changes,
                  count(*) FILTER (WHERE reason = 'Priority credit (immediate or payment increase)') AS priority_credit,
                  count(*) FILTER (WHERE reason = 'Higher priority payment method') AS higher_priority,
                  count(*) FILTER (WHERE reason = 'Ownership reassigned') AS reassigned
           FROM hist GROUP BY batch_date) h ON h.batch_date = d.batch_date
