SELECT broker, p.symbol AS written, count(*) AS line_count
FROM conform_positions c JOIN position_lines p USING (household_id, broker, exported_at, line_no)
WHERE c.symbol = 'CASH' GROUP BY ALL
