WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, marital
    FROM contacts
),
kept AS (SELECT * FROM people WHERE marital IS NOT NULL),
jobs AS (SELECT job, count(*) AS n FROM kept GROUP BY job),
maritals AS (SELECT marital, count(*) AS n FROM kept GROUP BY marital)
SELECT contact_id,
       ((1.0 / (SELECT count(*) FROM jobs)) / j.n + (1.0 / (SELECT count(*) FROM maritals)) / m.n) / 2.0 AS weight
FROM kept JOIN jobs j USING (job) JOIN maritals m USING (marital)
