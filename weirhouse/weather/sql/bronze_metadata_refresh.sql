SELECT * FROM bronze_per_env WHERE env NOT IN (SELECT env FROM key_clashes WHERE layer = 'bronze')
