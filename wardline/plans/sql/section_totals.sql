SELECT patient_num, section, count(*) AS n_rows,
       min(days_since_admission) AS first_day, max(days_since_admission) AS last_day
FROM (SELECT patient_num, 'SUMMARY' AS section, days_since_admission FROM $patient_summary
      UNION ALL SELECT patient_num, 'COURSE', days_since_admission FROM $clinical_course
      UNION ALL SELECT patient_num, concept_type, days_since_admission FROM $patient_observations)
WHERE patient_num IN (SELECT patient_num FROM stays)
GROUP BY ALL
