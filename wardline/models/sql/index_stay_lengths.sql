SELECT patient_num, if(admission_date < DATE '2020-11-01', 'train', 'test') AS split,
       if(max(discharge_date) BETWEEN admission_date AND DATE '2021-01-30',
          (max(discharge_date) - admission_date)::INTEGER, NULL) AS actual_days
FROM cohort LEFT JOIN stays USING (patient_num, admission_date)
GROUP BY patient_num, admission_date
