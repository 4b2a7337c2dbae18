WITH r AS (SELECT DISTINCT * FROM client_rate_periods WHERE to_date IS NULL OR to_date >= from_date),
     o AS (SELECT *, row_number() OVER (PARTITION BY client_id
                                        ORDER BY from_date, to_date NULLS LAST, agent_rate) AS k FROM r)
SELECT a.client_id, a.from_date AS from_date_a, a.to_date AS to_date_a, a.agent_rate AS rate_a,
       b.from_date AS from_date_b, b.to_date AS to_date_b, b.agent_rate AS rate_b,
       greatest(a.from_date, b.from_date) AS overlap_from,
       CASE WHEN a.to_date IS NULL THEN b.to_date WHEN b.to_date IS NULL THEN a.to_date
            ELSE least(a.to_date, b.to_date) END AS overlap_to
FROM o a JOIN o b ON a.client_id = b.client_id AND a.k < b.k
WHERE a.from_date <= coalesce(b.to_date, DATE '9999-12-31') AND b.from_date <= coalesce(a.to_date, DATE '9999-12-31')
