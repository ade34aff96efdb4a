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
, per_group AS (
    SELECT run_id, "round", split, 'job' AS group_type, grp AS g, avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END) AS error
    FROM scored GROUP BY ALL
    UNION ALL
    SELECT run_id, "round", split, 'marital', marital, avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END)
    FROM scored WHERE marital IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, "round", split, group_type ORDER BY error DESC, g) AS r_type,
              row_number() OVER (PARTITION BY run_id, "round", split ORDER BY error DESC, group_type, g) AS r_all
    FROM per_group
)
SELECT run_id, "round", split, group_type, error AS worst_error, g AS worst_group, group_type AS worst_type
FROM ranked WHERE r_type = 1
UNION ALL
SELECT run_id, "round", split, NULL, error, g, group_type FROM ranked WHERE r_all = 1
