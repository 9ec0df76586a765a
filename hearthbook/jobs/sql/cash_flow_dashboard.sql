WITH rounded AS (
    SELECT *, year = max(year) OVER (PARTITION BY household_id) AS is_latest,
           [format('{:,}', round_even(x::DOUBLE, 0)::BIGINT) FOR x IN [income, expense, net]] AS dollars,
           round_even((savings_rate::DECIMAL(30, 6) * 100)::DOUBLE, 0)::BIGINT * 0.01 AS rate
    FROM updated_cash_flow
)
SELECT household_id, year, is_latest, '$' || dollars[1] AS income, '$' || dollars[2] AS expense,
       if(net >= 0, '+$', '$') || dollars[3] AS net, rate || '%' AS savings_rate,
       count(*) FILTER (kind = 'unmapped') AS unmapped_alerts, count(*) FILTER (kind = 'others') AS others_alerts,
       count(*) FILTER (kind = 'abnormal') AS abnormal_alerts
FROM rounded LEFT JOIN read_alert_logs USING (household_id, year)
GROUP BY ALL
