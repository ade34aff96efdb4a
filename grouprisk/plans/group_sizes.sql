WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, marital
    FROM contacts
),
long AS (SELECT 'job' AS t, job AS g FROM people UNION ALL SELECT 'marital', marital FROM people),
sizes AS (SELECT t, g, count(*) AS n FROM long GROUP BY t, g)
SELECT t AS group_type, g AS "group", n,
       n / sum(n) OVER (PARTITION BY t) AS share,
       count(*) OVER (PARTITION BY t) AS num_groups
FROM sizes
