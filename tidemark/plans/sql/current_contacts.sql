SELECT * FROM current_contacts
