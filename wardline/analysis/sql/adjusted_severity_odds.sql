WITH exposures AS (
    SELECT DISTINCT patient_num, concept_type, concept_code, true AS exposed
    FROM ($diagnoses_icd9 UNION ALL $diagnoses_icd10 UNION ALL $medication_classes)
    WHERE days_since_admission < 0
), cells AS (
    SELECT concept_type, concept_code, sex, age_group, count(*) AS n,
           count(*) FILTER (exposed AND severe = 1) AS a,
           count(*) FILTER (exposed AND severe <> 1) AS b,
           count(*) FILTER (exposed IS NULL AND severe = 1) AS c,
           count(*) FILTER (exposed IS NULL AND severe <> 1) AS d
    FROM (SELECT * FROM $described_cohort p,
                        (SELECT DISTINCT concept_type, concept_code FROM exposures) k) everyone
    LEFT JOIN exposures USING (patient_num, concept_type, concept_code)
    GROUP BY ALL
)
SELECT concept_type, concept_code, sum(a + b)::BIGINT AS n_exposed,
       sum(a)::BIGINT AS n_exposed_severe, sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM cells
GROUP BY ALL
