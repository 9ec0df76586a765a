SELECT * FROM monthly_pivot
