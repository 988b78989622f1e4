SELECT * FROM {{bronze_accepted}}
