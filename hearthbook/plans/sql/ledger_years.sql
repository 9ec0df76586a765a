SELECT DISTINCT household_id, year FROM recent_years
