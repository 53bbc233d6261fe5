WITH signs AS (
    SELECT patient_num, start_date, 'lab' AS kind
    FROM facts JOIN lab_map ON local_lab_code = concept_cd
    WHERE loinc IN ('2019-8', '2703-7')
    UNION ALL
    SELECT patient_num, start_date, 'medication'
    FROM facts JOIN med_map ON local_med_code = concept_cd
    WHERE med_class IN ('SIANES', 'SICARDIAC', 'SEDATIVE', 'PRESSOR')
    UNION ALL
    SELECT patient_num, start_date, 'diagnosis' FROM $prefixed_facts
    WHERE concept_type = 'DIAG-ICD9' AND rest IN ('518.82', '997.31')
       OR concept_type = 'DIAG-ICD10' AND rest IN ('J80', 'J95.851')
    UNION ALL
    SELECT patient_num, start_date, 'procedure' FROM $ventilation_facts
)
SELECT c.patient_num, c.admission_date, (count(kind) > 0)::INTEGER AS severe,
       min(start_date::DATE) AS severe_date,
       min(start_date::DATE) FILTER (kind = 'lab') AS first_lab_date,
       min(start_date::DATE) FILTER (kind = 'medication') AS first_medication_date,
       min(start_date::DATE) FILTER (kind = 'diagnosis') AS first_diagnosis_date,
       min(start_date::DATE) FILTER (kind = 'procedure') AS first_procedure_date
FROM cohort c LEFT JOIN signs s ON s.patient_num = c.patient_num AND start_date >= admission_date
GROUP BY c.patient_num, c.admission_date
