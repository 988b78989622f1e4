SELECT *, failure_rate <= 0.01 AS passed FROM {{dq_summary}}
