WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, CASE WHEN subscribed = 'yes' THEN 1 ELSE 0 END AS y, age, balance, duration_s, campaign, pdays, previous
    FROM contacts
),
long AS (
    UNPIVOT (SELECT contact_id, age::DOUBLE AS age, balance::DOUBLE AS balance, duration_s::DOUBLE AS duration_s, campaign::DOUBLE AS campaign, pdays::DOUBLE AS pdays, previous::DOUBLE AS previous FROM people)
    ON age, balance, duration_s, campaign, pdays, previous INTO NAME feature VALUE value
),
models AS (SELECT DISTINCT ON (run_id, "round") * FROM model_rounds),
weights AS (
    SELECT run_id, "round", params[1] AS b0, len(feature_names) AS d,
           unnest(feature_names) AS feature, unnest(params[2:]) AS w
    FROM models
),
scores AS (
    SELECT g.run_id, g."round", l.contact_id, any_value(g.b0) + sum(g.w * l.value) AS z
    FROM weights g JOIN long l ON g.feature = l.feature
    GROUP BY g.run_id, g."round", l.contact_id
    HAVING count(l.value) = any_value(g.d)
),
probs AS (
    SELECT s.run_id, s."round", s.contact_id, p.job, p.y, 1.0 / (1.0 + exp(-s.z)) AS prob
    FROM scores s JOIN people p ON s.contact_id = p.contact_id
),
losses AS (
    SELECT *, CASE WHEN prob > 0.5 THEN 1 ELSE 0 END AS pred,
           least(greatest(prob, 1e-15), 1 - 1e-15) AS pc
    FROM probs
),
mixture AS (
    SELECT l.run_id, l.contact_id, any_value(l.job) AS job, any_value(l.y) AS y,
           (SELECT count(*) FROM models m WHERE m.run_id = l.run_id)::INTEGER AS rounds,
           avg(prob) AS expected_probability,
           avg(CASE WHEN pred <> y THEN 1.0 ELSE 0.0 END) AS expected_zero_one,
           avg(-y * ln(pc) - (1 - y) * ln(1 - pc)) AS expected_log_loss
    FROM losses l GROUP BY l.run_id, l.contact_id
),
report AS (
    SELECT run_id, job AS "group", count(*) AS n, avg(expected_zero_one) AS zero_one,
           avg(expected_log_loss) AS log_loss,
           avg(expected_zero_one) FILTER (WHERE y = 0) AS fp_rate,
           avg(expected_zero_one) FILTER (WHERE y = 1) AS fn_rate,
           grouping(job) AS all_rows
    FROM mixture GROUP BY GROUPING SETS ((run_id, job), (run_id))
)
SELECT run_id, "group", n, zero_one, log_loss, fp_rate, fn_rate,
       all_rows = 0 AND zero_one = max(CASE WHEN all_rows = 0 THEN zero_one END) OVER (PARTITION BY run_id) AS is_worst
FROM report
