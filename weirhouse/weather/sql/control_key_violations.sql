SELECT * FROM key_clashes
