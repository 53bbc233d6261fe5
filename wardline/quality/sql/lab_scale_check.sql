WITH ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY loinc, local_lab_code ORDER BY reading) AS in_code,
           cume_dist() OVER (PARTITION BY loinc ORDER BY reading) AS in_test
    FROM $lab_readings
), codes AS (
    SELECT loinc, local_lab_code, count(*) AS n_readings, min(reading) FILTER (in_code >= 0.5) AS own
    FROM ranked GROUP BY ALL
), tests AS (
    SELECT loinc, min(reading) FILTER (in_test >= 0.5) AS overall FROM ranked GROUP BY ALL
)
SELECT loinc, local_lab_code, n_readings, own::DOUBLE AS code_median,
       overall::DOUBLE AS loinc_median, (own > 5 * overall OR overall > 5 * own)::INTEGER AS suspect
FROM codes JOIN tests USING (loinc)
