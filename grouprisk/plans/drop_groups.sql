WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, job, marital, campaign
    FROM contacts
)
SELECT contact_id, job, marital, campaign
FROM people
WHERE NOT coalesce(job = 'unknown', false)
  AND NOT coalesce(marital = 'divorced', false)
  AND NOT coalesce(CAST(campaign AS VARCHAR) = '1', false)
