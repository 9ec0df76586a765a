SELECT DISTINCT household_id, broker, exported_at FROM position_lines WHERE broker IN ('primary', 'secondary')
