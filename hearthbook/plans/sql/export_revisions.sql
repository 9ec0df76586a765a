WITH steps AS (
    SELECT household_id, file_name, exported_at, year,
           lag(exported_at) OVER downloads AS previous_at, lag(file_name) OVER downloads AS previous_name
    FROM infer_target_year WHERE usable
    WINDOW downloads AS (PARTITION BY household_id, year ORDER BY exported_at, file_name DESC)
    QUALIFY previous_at IS NOT NULL
), copies AS (
    SELECT s.*, txn_date, account, description, amount,
           count(*) FILTER (t.file_name = s.file_name AND t.exported_at = s.exported_at) AS later,
           count(*) FILTER (t.file_name = previous_name AND t.exported_at = previous_at) AS earlier
    FROM steps s JOIN typed_lines t USING (household_id) GROUP BY ALL
)
SELECT household_id, file_name, exported_at, year, previous_at, sum(least(later, earlier))::BIGINT AS kept,
       sum(greatest(later - earlier, 0))::BIGINT AS added, sum(greatest(earlier - later, 0))::BIGINT AS removed,
       coalesce(sum(greatest(later - earlier, 0)) FILTER (txn_date < previous_at::DATE), 0)::BIGINT AS late,
       coalesce(sum(later * amount) - sum(earlier * amount), 0)::DECIMAL(18, 2) AS net_change
FROM copies GROUP BY household_id, file_name, exported_at, year, previous_at
