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
, ge AS (
    SELECT run_id, "round", split, grp, avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END) AS error
    FROM scored GROUP BY run_id, "round", split, grp
),
gm AS (
    SELECT *, avg(error) OVER (PARTITION BY run_id, split, grp ORDER BY "round" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mixture_error
    FROM ge
),
pe AS (
    SELECT run_id, "round", split, avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END) AS error
    FROM scored GROUP BY run_id, "round", split
),
pm AS (
    SELECT *, avg(error) OVER (PARTITION BY run_id, split ORDER BY "round" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mixture_error
    FROM pe
),
worst AS (
    SELECT run_id, split, "round", mixture_error AS worst_mixture_error, grp AS worst_group
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, split, "round" ORDER BY mixture_error DESC, grp) AS r FROM gm)
    WHERE r = 1
),
traj AS (
    SELECT pm.run_id, pm.split, pm."round", pm.mixture_error AS pop_mixture_error, w.worst_mixture_error, w.worst_group
    FROM pm LEFT JOIN worst w ON pm.run_id = w.run_id AND pm.split = w.split AND pm."round" = w."round"
),
ranges AS (
    SELECT run_id, split,
           max("round") AS last_round,
           arg_max(worst_mixture_error, "round") AS gamma_low,
           arg_min("round", (pop_mixture_error, worst_mixture_error, "round")) AS best_round,
           arg_min(worst_mixture_error, (pop_mixture_error, worst_mixture_error, "round")) AS gamma_high
    FROM traj GROUP BY run_id, split
)
SELECT run_id, j::INTEGER AS j,
       CASE WHEN j = 5 THEN gamma_high ELSE gamma_low + j * (gamma_high - gamma_low) / 5.0 END AS gamma
FROM ranges, range(0, 6) AS t(j)
WHERE split = 'train' AND (j = 0 OR gamma_high > gamma_low)
