WITH steps AS (
    SELECT patient_num, concept_code AS med_class, days_since_admission AS day,
           day - lag(day) OVER (PARTITION BY patient_num, concept_code ORDER BY day) AS gap
    FROM $medication_classes
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 30)
                  OVER (PARTITION BY patient_num, med_class ORDER BY day) AS era_no
    FROM steps
)
SELECT patient_num, med_class, era_no::INTEGER AS era_no, min(day) AS first_day,
       max(day) AS last_day, count(*) AS n_days
FROM numbered
GROUP BY ALL
