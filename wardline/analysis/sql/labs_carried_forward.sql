SELECT h.patient_num, h.days_since_admission, concept_code AS loinc,
       arg_max(value, l.days_since_admission) AS value,
       min(h.days_since_admission - l.days_since_admission) AS age_days
FROM $inpatient_course h
JOIN $daily_labs l ON l.patient_num = h.patient_num
    AND h.days_since_admission - l.days_since_admission BETWEEN 0 AND 3
GROUP BY ALL
