SELECT patient_num, concept_cd, start_date, nval_num,
       (start_date::DATE - admission_date)::INTEGER AS days_since_admission
FROM facts JOIN cohort USING (patient_num)
WHERE start_date::DATE - admission_date >= -365
