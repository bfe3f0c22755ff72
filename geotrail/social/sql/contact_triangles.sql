-- uses: operators.contacts
WITH closed AS (
    SELECT a.user_id, count(*) AS triangles
    FROM contacts a
    JOIN contacts b ON b.user_id = a.user_id AND a.contact_id < b.contact_id
    JOIN contacts c ON c.user_id = a.contact_id AND c.contact_id = b.contact_id
    GROUP BY ALL
)
SELECT user_id, count(*) AS contact_count, coalesce(max(triangles), 0) AS triangle_count,
    triangle_count / nullif(contact_count * (contact_count - 1) / 2, 0) AS clustering
FROM contacts LEFT JOIN closed USING (user_id)
GROUP BY user_id
