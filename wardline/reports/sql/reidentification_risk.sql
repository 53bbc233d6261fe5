SELECT patient_num,
       count(*) OVER (PARTITION BY sex, age_group, race, admission_date) AS same_day,
       count(*) OVER (PARTITION BY sex, age_group, race, last_day(admission_date)) AS same_month
FROM $patient_summary
