SELECT * FROM legacy
