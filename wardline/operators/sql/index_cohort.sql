SELECT patient_num, first_positive_date, min(start_date) AS admission_date
FROM (SELECT patient_num, min(start_date)::DATE AS first_positive_date
      FROM $positive_tests GROUP BY ALL) t
JOIN $inpatient_visits v USING (patient_num)
WHERE start_date - first_positive_date BETWEEN -7 AND 14
GROUP BY ALL
