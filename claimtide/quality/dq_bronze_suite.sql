SELECT * FROM {{suite_results}} WHERE layer = 'bronze'
