SELECT DISTINCT patient_num, days_since_admission, concept_type, rest AS concept_code, value
FROM $prefixed_facts
WHERE days_since_admission >= 0
  AND CASE concept_type
      WHEN 'PROC-ICD9' THEN
          rest = '96.04' OR regexp_matches(concept_cd, regexp_escape(prefix) || '96.7[012]')
      WHEN 'PROC-ICD10' THEN
          rest = '0BH17EZ' OR regexp_matches(concept_cd, regexp_escape(prefix) || '5A09[345]')
      END
