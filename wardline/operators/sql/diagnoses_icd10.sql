SELECT DISTINCT patient_num, days_since_admission, concept_type, rest[:3] AS concept_code, value
FROM $prefixed_facts
WHERE concept_type = 'DIAG-ICD10'
