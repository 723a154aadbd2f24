SELECT * EXCLUDE (entered_at) FROM screened
