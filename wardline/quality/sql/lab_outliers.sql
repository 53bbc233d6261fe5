WITH ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY concept_code ORDER BY value) AS share FROM $daily_labs
), quartiles AS (
    SELECT concept_code, (min(value) FILTER (share >= 0.25))::DECIMAL(30, 5) AS q1,
           (min(value) FILTER (share >= 0.75))::DECIMAL(30, 5) AS q3
    FROM ranked GROUP BY ALL
)
SELECT patient_num, concept_code AS loinc, days_since_admission, value,
       (4 * q1 - 3 * q3)::DECIMAL(20, 5) AS low_fence,
       (4 * q3 - 3 * q1)::DECIMAL(20, 5) AS high_fence
FROM ranked JOIN quartiles USING (concept_code)
WHERE value < low_fence OR value > high_fence
