WITH vocabularies AS (
    SELECT unnest(['DIAG-ICD9', 'DIAG-ICD10', 'PROC-ICD9', 'PROC-ICD10']) AS concept_type,
           unnest([code_prefix_icd9cm, code_prefix_icd10cm,
                   code_prefix_icd9proc, code_prefix_icd10pcs]) AS prefix
    FROM site_config
)
SELECT patient_num, days_since_admission, concept_type, concept_cd, start_date, prefix,
       concept_cd[length(prefix) + 1:] AS rest, (-999)::DECIMAL(18, 5) AS value
FROM $align_to_index f JOIN vocabularies ON length(prefix) > 0 AND starts_with(concept_cd, prefix)
