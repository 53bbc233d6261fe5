WITH known AS (
    SELECT * FROM facts WHERE coalesce(import_date < DATE '2021-01-01', true)
), earlier AS (
    WITH facts AS (SELECT * FROM known) SELECT * FROM $patient_observations
)
SELECT concept_type,
       if(earlier.value IS NULL, 'added', if(earlier.value = later.value, 'unchanged', 'revised'))
           AS change,
       count(*) AS n_rows, count(DISTINCT patient_num) AS n_patients
FROM $patient_observations later
LEFT JOIN earlier USING (patient_num, concept_type, concept_code, days_since_admission)
GROUP BY ALL
