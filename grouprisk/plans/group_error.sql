WITH log AS (
    SELECT DISTINCT ON (log_id) log_id, run_id, "round", contact_id, split, score
    FROM score_log
),
people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, marital, subscribed
    FROM contacts
),
scored AS (
    SELECT l.log_id, l.run_id, l."round", l.split, l.contact_id, l.score,
           p.job AS grp, p.marital,
           CASE WHEN p.subscribed = 'yes' THEN 1 ELSE 0 END AS y,
           CASE WHEN l.score > 0.5 THEN 1 ELSE 0 END AS pred,
           least(greatest(l.score, 1e-15), 1 - 1e-15) AS p
    FROM log l JOIN people p ON l.contact_id = p.contact_id
    WHERE l.score IS NOT NULL
)
SELECT run_id, "round", split, grp AS "group", count(*) AS n, avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END) AS error
FROM scored GROUP BY run_id, "round", split, grp
