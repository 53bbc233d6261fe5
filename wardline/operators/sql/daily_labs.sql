-- The mean is taken in whole units of the eleventh decimal, because avg() would use doubles.
WITH totals AS (
    SELECT patient_num, (start_date::DATE - admission_date)::INTEGER AS days_since_admission, loinc,
           replace(sum(reading)::VARCHAR, '.', '')::HUGEINT AS units, count(*)::HUGEINT AS n
    FROM $lab_readings r JOIN cohort USING (patient_num)
    GROUP BY ALL
)
SELECT patient_num, days_since_admission, 'LAB-LOINC' AS concept_type, loinc AS concept_code,
       ((sign(units) * ((abs(units) + n * 500000) // (n * 1000000)))::DECIMAL(30, 0) * 0.00001)
           ::DECIMAL(18, 5) AS value
FROM totals
WHERE days_since_admission >= -60
