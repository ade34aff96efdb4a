WITH log AS (
    SELECT DISTINCT ON (log_id) log_id, run_id, "round", contact_id, split, score, logged_at
    FROM score_log
),
known AS (SELECT DISTINCT contact_id FROM contacts),
tagged AS (
    SELECT l.*,
           CASE WHEN l.score IS NULL THEN 'null_score'
                WHEN l.score < 0 OR l.score > 1 THEN 'score_range'
                WHEN l."round" < 1 THEN 'bad_round'
                WHEN l.split IS NULL OR l.split NOT IN ('train', 'validation') THEN 'bad_split'
                WHEN k.contact_id IS NULL THEN 'unknown_contact' END AS failed
    FROM log l LEFT JOIN known k ON l.contact_id = k.contact_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, "round", contact_id ORDER BY logged_at, log_id) AS r
    FROM tagged WHERE failed IS NULL
)
SELECT log_id, run_id, "round", contact_id, split, score, logged_at FROM ranked WHERE r = 1
