SELECT (SELECT siteid FROM site_config) AS siteid, patient_num,
       (calendar_date - admission_date)::INTEGER AS days_since_admission, calendar_date,
       1 AS in_hospital, severe, (death_date IS NOT NULL)::INTEGER AS deceased
FROM $hospital_days h JOIN cohort USING (patient_num)
