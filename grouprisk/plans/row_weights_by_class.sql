WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, CASE WHEN subscribed = 'yes' THEN 1 ELSE 0 END AS label
    FROM contacts
),
groups AS (SELECT job, count(*) FILTER (WHERE label = 0) AS neg FROM people GROUP BY job),
total AS (SELECT count(*) AS n FROM people)
SELECT contact_id, label,
       CASE WHEN label = 0 AND neg > 0 THEN 1.0 / total.n + 0.1 / neg ELSE 1.0 / total.n END AS weight
FROM people JOIN groups USING (job), total
