SELECT patient_num, first_procedure_date,
       if(first_procedure_date IS NULL, if(severe = 1, 'flag_only', 'neither'),
          if(severe = 1, 'both', 'procedure_only')) AS status,
       (first_procedure_date - severe_date)::INTEGER AS gap_days
FROM cohort
LEFT JOIN (SELECT patient_num, min(start_date)::DATE AS first_procedure_date
           FROM $ventilation_facts GROUP BY ALL) v USING (patient_num)
