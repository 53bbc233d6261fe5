SELECT * FROM visits
WHERE start_date IS NOT NULL
  AND visit_type IN (SELECT local_code FROM code_map WHERE code = 'inpatient')
