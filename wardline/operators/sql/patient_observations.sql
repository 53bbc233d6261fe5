SELECT (SELECT siteid FROM site_config) AS siteid, *
FROM ($diagnoses_icd9 UNION ALL $diagnoses_icd10
      UNION ALL $medication_classes UNION ALL $daily_labs
      UNION ALL $procedures_icd9 UNION ALL $procedures_icd10)
