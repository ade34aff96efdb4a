WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, marital
    FROM contacts
)
SELECT contact_id, 'job' AS group_type, job AS "group" FROM people
UNION ALL
SELECT contact_id, 'marital', marital FROM people
