WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, contact_ts
    FROM contacts
),
firsts AS (
    SELECT job, arg_min(contact_id, (contact_ts, contact_id)) AS first_contact_id,
           min((contact_ts, contact_id)) AS first_row, count(*) AS n
    FROM people GROUP BY job
)
SELECT job AS "group", (row_number() OVER (ORDER BY first_row) - 1)::INTEGER AS group_id, first_contact_id, n
FROM firsts
