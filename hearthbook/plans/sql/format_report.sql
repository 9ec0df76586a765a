SELECT household_id, year, row_no, level, coalesce(category, txn_type, 'Grand Total') AS label,
       regexp_replace(format('${:,}', round_even(COLUMNS('^(...|total)$')::DOUBLE, 0)::BIGINT), '^\$-(.*)', '($\1)')
           AS '\1'
FROM monthly_summary
