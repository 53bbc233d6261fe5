SELECT 'summary' AS table_name, rank() OVER (ORDER BY admission_date, patient_num) AS row_no,
       patient_num, days_since_admission, NULL AS concept_type, NULL AS concept_code
FROM $patient_summary
UNION ALL
SELECT 'course', rank() OVER (ORDER BY patient_num, days_since_admission),
       patient_num, days_since_admission, NULL, NULL
FROM $clinical_course
UNION ALL
SELECT 'observations',
       rank() OVER (ORDER BY patient_num, concept_type, concept_code, days_since_admission),
       patient_num, days_since_admission, concept_type, concept_code
FROM $patient_observations
UNION ALL
SELECT 'mapping', rank() OVER (ORDER BY patient_num), patient_num, NULL, NULL, NULL
FROM $identity_study_ids
