SELECT concept_type, concept_code, coalesce(month, 'all') AS admission_month,
       count(DISTINCT patient_num) AS count
FROM $patient_observations o
JOIN (SELECT patient_num, strftime(admission_date, '%Y-%m') AS month FROM cohort) c
    USING (patient_num)
WHERE days_since_admission >= 0
GROUP BY concept_type, concept_code, ROLLUP (month)
