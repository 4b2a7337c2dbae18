-- include: _replay
SELECT h.payment_id, l.process_version AS stored_version, f.process_version AS final_version,
       count(*) AS history_rows,
       coalesce(min(h.process_version) = coalesce(l.process_version, 0) + 1
                AND max(h.process_version) = f.process_version
                AND count(DISTINCT h.process_version) = count(*)
                AND max(h.process_version) - min(h.process_version) + 1 = count(*), false) AS consistent
FROM hist h
LEFT JOIN ownership_ledger l ON l.payment_id = h.payment_id
LEFT JOIN final f ON f.payment_id = h.payment_id
GROUP BY h.payment_id, l.process_version, f.process_version
