SELECT concept_code AS loinc, days_since_admission, patient_group, count(*) AS n_patients,
       sum(value)::DOUBLE / count(*) AS mean_value, stddev_samp(value) AS stdev_value
FROM $daily_labs l
JOIN cohort USING (patient_num)
JOIN (VALUES ('all'), ('ever_severe')) g (patient_group) ON patient_group = 'all' OR severe = 1
GROUP BY ALL
