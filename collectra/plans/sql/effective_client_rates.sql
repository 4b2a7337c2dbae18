WITH rates AS (SELECT DISTINCT * FROM client_rate_periods),
     days AS (SELECT CAST(d AS DATE) AS rate_date
              FROM generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d)),
     hits AS (SELECT r.client_id, d.rate_date, r.agent_rate, r.from_date, r.to_date,
                     row_number() OVER (PARTITION BY r.client_id, d.rate_date
                                        ORDER BY r.from_date DESC, r.to_date DESC, r.agent_rate DESC) AS rn
              FROM rates r JOIN days d ON d.rate_date BETWEEN r.from_date AND r.to_date)
SELECT client_id, rate_date, agent_rate, from_date, to_date FROM hits WHERE rn = 1
