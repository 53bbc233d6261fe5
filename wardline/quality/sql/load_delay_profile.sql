SELECT fact_date, count(*) AS n_facts, count(*) - count(delay) AS n_unstamped,
       count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay IN (0, 1)) AS n_on_time,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS n_within_week,
       count(*) FILTER (delay >= 8) AS n_later, max(delay)::INTEGER AS max_delay
FROM (SELECT start_date::DATE AS fact_date, import_date::DATE - start_date::DATE AS delay FROM facts)
GROUP BY ALL
