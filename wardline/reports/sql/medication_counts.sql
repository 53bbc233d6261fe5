SELECT med_class,
       count(DISTINCT patient_num) FILTER (days_since_admission < 0) AS n_before,
       count(DISTINCT patient_num) FILTER (days_since_admission >= 0) AS n_since,
       count(DISTINCT patient_num) FILTER (days_since_admission < 0 AND severe = 1)
           AS n_severe_before,
       count(DISTINCT patient_num) FILTER (days_since_admission >= 0 AND severe = 1)
           AS n_severe_since
FROM (SELECT DISTINCT med_class FROM med_map) k
LEFT JOIN $medication_classes m ON concept_code = med_class
LEFT JOIN cohort USING (patient_num)
GROUP BY ALL
