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
    SELECT run_id, "round", split, grp, count(*) AS n,
           avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END) AS zero_one,
           (count(*) FILTER (WHERE y = 0 AND pred = 1))::DOUBLE / nullif(count(*) FILTER (WHERE y = 0), 0) AS fp_rate,
           (count(*) FILTER (WHERE y = 1 AND pred = 0))::DOUBLE / nullif(count(*) FILTER (WHERE y = 1), 0) AS fn_rate,
           avg(-y * ln(p) - (1 - y) * ln(1 - p)) AS log
    FROM scored GROUP BY GROUPING SETS ((run_id, "round", split, grp), (run_id, "round", split))
)
SELECT run_id, "round", split, 'zero_one' AS metric, grp AS "group", n, zero_one AS value FROM per_group
UNION ALL SELECT run_id, "round", split, 'fp_rate', grp, n, fp_rate FROM per_group
UNION ALL SELECT run_id, "round", split, 'fn_rate', grp, n, fn_rate FROM per_group
UNION ALL SELECT run_id, "round", split, 'log', grp, n, log FROM per_group
