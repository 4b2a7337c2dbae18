WITH h AS (
    SELECT *, row_number() OVER w AS place, row_number() OVER w - row_number() OVER (
        PARTITION BY payment_id, new_user_id ORDER BY process_version, modified_ts, new_user_id) AS island
    FROM ownership_history
    WINDOW w AS (PARTITION BY payment_id ORDER BY process_version, modified_ts, new_user_id)
), runs AS (
    SELECT payment_id, new_user_id AS user_id, min(place) AS first_place, arg_min(modified_ts, place) AS from_ts, count(*) AS changes
    FROM h GROUP BY payment_id, new_user_id, island
)
SELECT payment_id, row_number() OVER p AS period_no, user_id, from_ts, lead(from_ts) OVER p AS to_ts, changes
FROM runs WINDOW p AS (PARTITION BY payment_id ORDER BY first_place)
