WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, subscribed
    FROM contacts
)
SELECT job AS "group",
       count(*) FILTER (WHERE subscribed = 'yes') AS n_pos,
       count(*) FILTER (WHERE subscribed = 'no') AS n_neg,
       count(*) FILTER (WHERE subscribed = 'yes') + count(*) FILTER (WHERE subscribed = 'no') AS n
FROM people GROUP BY job
