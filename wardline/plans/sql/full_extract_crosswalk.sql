WITH observed AS (
    SELECT patient_num, count(*) AS n,
           count(*) FILTER (concept_type LIKE 'PROC%') AS procedures,
           sum(value) FILTER (concept_type = 'LAB-LOINC') AS lab_total
    FROM ($diagnoses_icd9 UNION ALL $diagnoses_icd10 UNION ALL $medication_classes
          UNION ALL $daily_labs UNION ALL $procedures_loose)
    GROUP BY ALL
), days AS (
    SELECT patient_num, count(*) AS n FROM $hospital_days GROUP BY ALL
)
SELECT siteid, patient_num::VARCHAR AS patient_num, study_num::VARCHAR AS study_num,
       round(days_since_admission + 0.75)::INTEGER AS days_since_admission, still_in_hospital,
       coalesce(days.n, 0) AS course_rows, coalesce(observed.n, 0) AS observation_rows,
       coalesce(procedures, 0) AS procedure_rows,
       coalesce(lab_total, 0)::DECIMAL(38, 5) AS lab_total
FROM $patient_summary s
JOIN $crosswalk_study_ids x USING (patient_num)
LEFT JOIN days USING (patient_num)
LEFT JOIN observed USING (patient_num)
WHERE status = 'ok'
