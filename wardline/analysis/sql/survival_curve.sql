WITH steps AS (
    SELECT age_group, days AS days_since_admission,
           (sum(count(*)) OVER (PARTITION BY age_group ORDER BY days DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (died) AS n_died, count(*) FILTER (NOT died) AS n_censored
    FROM $survival_times
    GROUP BY age_group, days
)
SELECT *, product(1 - n_died / n_at_risk)
              OVER (PARTITION BY age_group ORDER BY days_since_admission) AS survival
FROM steps
