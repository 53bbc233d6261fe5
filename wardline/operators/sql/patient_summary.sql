SELECT (SELECT siteid FROM site_config) AS siteid, patient_num, admission_date,
       calendar_days AS days_since_admission, h.* EXCLUDE (patient_num),
       severe_date, severe, death_date, deceased, d.* EXCLUDE (patient_num)
FROM $outcome_flags o
JOIN $follow_up_days f USING (patient_num)
JOIN $hospital_status h USING (patient_num)
JOIN $default_demographics d USING (patient_num)
