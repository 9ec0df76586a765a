WITH counted AS (
    SELECT household_id, file_name, exported_at, count(*) AS txn_count, count(written) - count(txn_date) AS bad_dates,
           try_cast(regexp_extract(file_name, '(\d{4})-\d\d-\d\d_thru_\d{4}-\d\d-\d\d', 1) AS INTEGER) AS named
    FROM typed_lines GROUP BY ALL
), commonest AS (
    SELECT household_id, file_name, exported_at, year(txn_date)::INTEGER AS seen
    FROM typed_lines WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY household_id, file_name, exported_at ORDER BY count(*) DESC, seen) = 1
)
SELECT household_id, file_name, exported_at, coalesce(named, seen) AS year,
       CASE WHEN named IS NOT NULL THEN 'name' WHEN seen IS NOT NULL THEN 'data' END AS year_from,
       txn_count, bad_dates, year_from IS NOT NULL AND bad_dates = 0 AS usable
FROM counted LEFT JOIN commonest USING (household_id, file_name, exported_at)
