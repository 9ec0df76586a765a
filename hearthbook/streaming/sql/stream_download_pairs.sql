SELECT p.household_id, p.exported_at, i.exported_at AS income_at, i.exported_at IS NOT NULL AS paired
FROM position_exports p
LEFT JOIN (SELECT DISTINCT household_id, exported_at FROM income_lines) i
       ON i.household_id = p.household_id
      AND i.exported_at BETWEEN p.exported_at - INTERVAL 24 HOUR AND p.exported_at + INTERVAL 24 HOUR
WHERE broker = 'primary'
QUALIFY row_number() OVER (PARTITION BY p.household_id, p.exported_at
                           ORDER BY abs(epoch_us(i.exported_at) - epoch_us(p.exported_at)), i.exported_at) = 1
