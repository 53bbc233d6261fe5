SELECT DISTINCT patient_num, days_since_admission, 'MED-CLASS' AS concept_type,
       med_class AS concept_code, (-999)::DECIMAL(18, 5) AS value
FROM $align_to_index f JOIN med_map ON local_med_code = concept_cd
