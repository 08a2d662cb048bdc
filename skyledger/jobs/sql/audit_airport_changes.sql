SELECT * FROM airport_entries
