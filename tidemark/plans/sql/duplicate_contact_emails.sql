SELECT lower(trim(email)) AS email_key, count(*) AS contact_count,
       count(DISTINCT account_id) AS account_count,
       min(contact_id) AS first_contact_id, max(contact_id) AS last_contact_id
FROM current_contacts
WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY lower(trim(email))
HAVING count(*) > 1
