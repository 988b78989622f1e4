SELECT * FROM {{suite_results}} WHERE rule = 'not_null'
