SELECT * REPLACE ('other' AS race, 0 AS race_collected) FROM $patient_summary
