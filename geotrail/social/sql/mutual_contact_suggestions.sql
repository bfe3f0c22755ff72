-- uses: operators.contacts
WITH mutual AS (
    SELECT a.user_id, b.contact_id, count(*) AS mutual_contacts
    FROM contacts a JOIN contacts b ON a.contact_id = b.user_id
    WHERE a.user_id <> b.contact_id
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY mutual_contacts DESC, contact_id))::INT AS suggestion_rank,
    contact_id AS suggested_id, mutual_contacts
FROM mutual ANTI JOIN contacts USING (user_id, contact_id)
WHERE mutual_contacts >= 2
QUALIFY suggestion_rank <= 10
