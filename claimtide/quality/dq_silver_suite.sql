SELECT * FROM {{suite_results}} WHERE layer = 'silver'
