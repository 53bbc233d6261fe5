SELECT (SELECT siteid FROM site_config) AS siteid, c.patient_num,
       (l.d - c.admission_date)::INTEGER AS days_since_admission, l.d AS calendar_date,
       (h.calendar_date IS NOT NULL)::INTEGER AS in_hospital,
       (c.severe = 1 AND coalesce(c.severe_date <= l.d, true))::INTEGER AS severe,
       coalesce(c.death_date <= l.d, false)::INTEGER AS deceased
FROM cohort c
JOIN date_list l ON l.d >= c.admission_date
LEFT JOIN $hospital_days h ON h.patient_num = c.patient_num AND h.calendar_date = l.d
WHERE c.patient_num IN (SELECT patient_num FROM stays)
