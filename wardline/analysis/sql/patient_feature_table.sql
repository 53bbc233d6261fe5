WITH o AS (
    SELECT patient_num AS id, concept_type AS kind, concept_code AS code,
           days_since_admission AS day, value
    FROM $patient_observations
), labs AS (
    SELECT id, code, arg_min(value, day) AS value FROM o
    WHERE kind = 'LAB-LOINC' AND day BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT patient_num, sex, age_group, severe, deceased,
       (SELECT count(*) FROM $hospital_days h WHERE h.patient_num = s.patient_num) AS hospital_days,
       (SELECT count(DISTINCT day) FROM o WHERE id = patient_num AND kind LIKE 'PROC%')
           AS ventilation_days,
       coalesce((SELECT list(DISTINCT code ORDER BY code) FROM o
                 WHERE id = patient_num AND kind = 'DIAG-ICD10' AND day < 0), []) AS prior_diagnoses,
       coalesce((SELECT list(DISTINCT code ORDER BY code) FROM o
                 WHERE id = patient_num AND kind = 'MED-CLASS' AND day < 0), []) AS prior_med_classes,
       coalesce((SELECT list(code ORDER BY code) FROM labs WHERE id = patient_num), []) AS lab_codes,
       coalesce((SELECT list(value ORDER BY code) FROM labs WHERE id = patient_num), []) AS lab_values
FROM $patient_summary s
