WITH RECURSIVE history AS (
    SELECT DISTINCT patient_num, concept_code FROM $diagnoses_icd10 WHERE days_since_admission < 0
), held (patient_num, codes) AS (
    SELECT patient_num, []::VARCHAR[] FROM cohort
    UNION ALL
    SELECT patient_num, list_append(codes, concept_code)
    FROM held JOIN history USING (patient_num)
    WHERE len(codes) = 0 OR len(codes) < 4 AND concept_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, concept_code) * 1000
        >= greatest(3000, (SELECT count(*) FROM cohort))
)
SELECT codes, len(codes)::INTEGER AS set_size, count(*) AS n_patients,
       count(*) FILTER (severe = 1) AS n_severe
FROM held JOIN cohort USING (patient_num)
WHERE len(codes) > 0
GROUP BY codes
