SELECT * FROM current_legs
