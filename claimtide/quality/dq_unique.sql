SELECT * FROM {{suite_results}} WHERE rule = 'unique'
