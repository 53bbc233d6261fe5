SELECT concept_type, concept_code,
       count(DISTINCT patient_num) FILTER (days_since_admission < 0) AS n_before,
       count(DISTINCT patient_num) FILTER (days_since_admission >= 0) AS n_since,
       count(DISTINCT patient_num) FILTER (days_since_admission < 0 AND severe = 1)
           AS n_severe_before,
       count(DISTINCT patient_num) FILTER (days_since_admission >= 0 AND severe = 1)
           AS n_severe_since
FROM ($diagnoses_icd9 UNION ALL $diagnoses_icd10) d JOIN cohort USING (patient_num)
GROUP BY ALL
