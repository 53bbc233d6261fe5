SELECT DISTINCT patient_num, concept_cd, start_date FROM facts
WHERE concept_cd IN (SELECT local_code FROM code_map WHERE code = 'covidpos')
