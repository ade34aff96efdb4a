WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job
    FROM contacts
),
groups AS (SELECT job, count(*) AS n_g FROM people GROUP BY job),
raw AS (SELECT job, (n_g / (SELECT count(*) FROM people) - 0.02) / n_g AS w FROM groups)
SELECT contact_id, w - least(0.0, (SELECT min(w) FROM raw)) AS weight
FROM people JOIN raw USING (job)
