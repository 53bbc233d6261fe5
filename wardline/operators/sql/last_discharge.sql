SELECT patient_num, max(discharge_date) AS last_discharge_date FROM stays GROUP BY ALL
