SELECT DISTINCT patient_num, days_since_admission, concept_type, rest AS concept_code, value
FROM $ventilation_facts
WHERE concept_type = 'PROC-ICD10'
