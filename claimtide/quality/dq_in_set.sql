SELECT * FROM {{suite_results}} WHERE rule = 'in_set'
