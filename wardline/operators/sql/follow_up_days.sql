SELECT patient_num, (DATE '2021-01-31' - admission_date)::INTEGER AS calendar_days,
       round(date_diff('hour', admission_date, TIMESTAMP '2021-01-31 18:00:00') / 24)::INTEGER
           AS elapsed_days
FROM cohort
