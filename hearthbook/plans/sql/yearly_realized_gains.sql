SELECT household_id, year(sold_at)::INTEGER AS year,
       CASE WHEN sold_at::DATE > acquired_at::DATE + INTERVAL 12 MONTHS THEN 'long' ELSE 'short' END AS term,
       count(*) AS matches, count(*) - count(g.gain) AS unpriced,
       coalesce(sum(g.cost) FILTER (g.gain IS NOT NULL), 0) AS cost,
       coalesce(sum(g.proceeds) FILTER (g.gain IS NOT NULL), 0) AS proceeds, coalesce(sum(g.gain), 0) AS gain
FROM realized_gains g GROUP BY 1, 2, 3
