SELECT DISTINCT c.patient_num, l.d AS calendar_date
FROM cohort c
JOIN stays s ON s.patient_num = c.patient_num AND s.admission_date >= c.admission_date
JOIN date_list l ON l.d BETWEEN s.admission_date AND s.discharge_date
