SELECT * FROM $prefixed_facts
WHERE days_since_admission >= 0
  AND CASE concept_type
      WHEN 'PROC-ICD9' THEN rest IN ('96.04', '96.70', '96.71', '96.72')
      WHEN 'PROC-ICD10' THEN rest = '0BH17EZ' OR rest[:5] IN ('5A093', '5A094', '5A095')
      END
