WITH marked AS (
    SELECT household_id, year, line_no, trim(line, $white_space) AS text,
           CASE WHEN contains(line, 'UNMAPPED CATEGORIES') THEN 'unmapped'
                WHEN contains(line, 'CATEGORIES ROLLED INTO ''OTHERS''') THEN 'others'
                WHEN contains(line, 'ABNORMAL TRANSACTIONS') THEN 'abnormal' END AS heading
    FROM write_alert_log
)
SELECT household_id, year, line_no,
       last_value(heading IGNORE NULLS) OVER (PARTITION BY household_id, year ORDER BY line_no) AS kind,
       substr(text, 3) AS message
FROM marked
QUALIFY kind IS NOT NULL AND heading IS NULL AND starts_with(text, '-')
