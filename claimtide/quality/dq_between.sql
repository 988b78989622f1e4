SELECT * FROM {{suite_results}} WHERE rule = 'between'
