SELECT patient_num, concept_code AS loinc,
       first(day ORDER BY abs(day), day) FILTER (day <= 2) AS baseline_day,
       first(value ORDER BY abs(day), day) FILTER (day <= 2) AS baseline_value,
       first(day ORDER BY value DESC, day) FILTER (day >= 0) AS peak_day,
       max(value) FILTER (day >= 0) AS peak_value, count(*) AS n_days
FROM (SELECT *, days_since_admission AS day FROM $daily_labs)
WHERE day BETWEEN -2 AND 14
GROUP BY ALL
