SELECT * EXCLUDE (row_no, level) FROM monthly_summary WHERE level = 'category'
