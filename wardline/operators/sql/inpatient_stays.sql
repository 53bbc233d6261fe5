SELECT DISTINCT patient_num, start_date AS admission_date,
       coalesce(end_date, DATE '2021-01-31') AS discharge_date
FROM $inpatient_visits
