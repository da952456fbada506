WITH moments AS (
    SELECT * FROM usable_updates WHERE NOT cancelled
    QUALIFY update_id = max(update_id) OVER (PARTITION BY student, changed_at)
), openings AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY student ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1
         OR industry IS DISTINCT FROM lag(industry) OVER w
         OR professional_experience IS DISTINCT FROM lag(professional_experience) OVER w
)
SELECT student, (row_number() OVER w)::INT AS version_no, industry, professional_experience,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY student ORDER BY changed_at)
