SELECT patient_num,
       coalesce(nullif(latest, DATE '2021-01-31'), DATE '1900-01-01') AS last_discharge_date,
       (latest = DATE '2021-01-31')::INTEGER AS still_in_hospital
FROM $last_discharge d (patient_num, latest)
