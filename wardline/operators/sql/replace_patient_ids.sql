SELECT siteid, study_num AS patient_num, days_since_admission, concept_type, concept_code, value
FROM $patient_observations o JOIN $crosswalk_study_ids x USING (patient_num)
WHERE status = 'ok'
