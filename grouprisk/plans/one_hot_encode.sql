WITH people AS (
    SELECT DISTINCT ON (contact_id) contact_id, marital, education, housing, loan, channel, poutcome
    FROM contacts
),
long AS (
    SELECT contact_id, 'marital' AS c, marital AS v FROM people
    UNION ALL SELECT contact_id, 'education' AS c, education AS v FROM people
    UNION ALL SELECT contact_id, 'housing' AS c, housing AS v FROM people
    UNION ALL SELECT contact_id, 'loan' AS c, loan AS v FROM people
    UNION ALL SELECT contact_id, 'channel' AS c, channel AS v FROM people
    UNION ALL SELECT contact_id, 'poutcome' AS c, poutcome AS v FROM people
),
levels AS (
    SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS r, count(*) OVER (PARTITION BY c) AS k
    FROM (SELECT DISTINCT c, v FROM long WHERE v IS NOT NULL)
),
indicators AS (SELECT c, v, k FROM levels WHERE k >= 3 OR (k = 2 AND r = 2) OR k = 1)
SELECT l.contact_id, i.c || '=' || i.v AS feature,
       CASE WHEN i.k = 1 THEN 0.0 WHEN l.v = i.v THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN indicators i ON l.c = i.c
