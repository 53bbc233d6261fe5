WITH observed AS (
    SELECT patient_num, count(*) AS n, sum(value) FILTER (concept_type = 'LAB-LOINC') AS lab_total
    FROM $patient_observations GROUP BY ALL
), days AS (
    SELECT patient_num, count(*) AS n, count(*) FILTER (in_hospital = 1) AS inside
    FROM $clinical_course GROUP BY ALL
)
SELECT siteid, patient_num, admission_date, coalesce(days.n, 0) AS course_rows,
       coalesce(inside, 0) AS hospital_days, coalesce(observed.n, 0) AS observation_rows,
       coalesce(lab_total, 0)::DECIMAL(38, 5) AS lab_total
FROM $patient_summary s LEFT JOIN days USING (patient_num) LEFT JOIN observed USING (patient_num)
