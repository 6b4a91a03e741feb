SELECT * FROM stg_contacts
