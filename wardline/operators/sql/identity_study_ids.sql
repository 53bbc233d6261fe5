SELECT (SELECT siteid FROM site_config) AS siteid, patient_num, patient_num AS study_num
FROM cohort
WHERE patient_num IN (SELECT patient_num FROM stays)
