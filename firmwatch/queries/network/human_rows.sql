SELECT * FROM flatten_officers WHERE NOT is_corporate
