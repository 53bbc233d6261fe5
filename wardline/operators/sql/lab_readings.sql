SELECT patient_num, start_date, loinc, local_lab_code,
       nval_num::DECIMAL(23, 5) * scale_factor AS reading
FROM facts JOIN lab_map ON local_lab_code = concept_cd
WHERE nval_num >= 0 AND scale_factor IS NOT NULL
