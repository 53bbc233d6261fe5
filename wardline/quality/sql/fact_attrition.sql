WITH flagged AS (
    SELECT f.*, start_date::DATE - admission_date AS day,
           coalesce(starts_with(concept_cd, nullif(code_prefix_icd9cm, ''))
                    OR starts_with(concept_cd, nullif(code_prefix_icd10cm, ''))
                    OR concept_cd IN (SELECT local_med_code FROM med_map), false) AS history,
           coalesce(concept_cd IN (SELECT local_lab_code FROM lab_map), false) AS lab,
           concept_cd IN (SELECT local_lab_code FROM lab_map WHERE scale_factor IS NOT NULL)
               AS scaled,
           coalesce(starts_with(concept_cd, nullif(code_prefix_icd9proc, ''))
                    AND concept_cd[length(code_prefix_icd9proc) + 1:]
                        IN ('96.04', '96.70', '96.71', '96.72')
                    OR starts_with(concept_cd, nullif(code_prefix_icd10pcs, ''))
                    AND regexp_matches(concept_cd[length(code_prefix_icd10pcs) + 1:],
                                       '^(0BH17EZ\z|5A09[345])'), false) AS ventilation
    FROM facts f LEFT JOIN cohort USING (patient_num), site_config
)
SELECT split_part(concept_cd, ':', 1) AS code_family,
       CASE WHEN day IS NULL THEN 'not_in_cohort'
            WHEN NOT (history OR lab OR ventilation) THEN 'unselected_code'
            WHEN history AND day >= -365 OR ventilation AND day >= 0 THEN 'used'
            WHEN NOT (lab AND day >= -60) THEN 'too_early'
            WHEN scaled AND nval_num >= 0 THEN 'used'
            ELSE 'unusable_value' END AS outcome,
       count(*) AS n_facts, count(DISTINCT patient_num) AS n_patients
FROM flagged
GROUP BY ALL
