WITH known AS (
    SELECT local_code AS code, false AS is_prefix FROM code_map
    UNION SELECT local_med_code, false FROM med_map
    UNION SELECT local_lab_code, false FROM lab_map
    UNION SELECT nullif(prefix, ''), true
          FROM (SELECT unnest([code_prefix_icd9cm, code_prefix_icd10cm, code_prefix_icd9proc,
                               code_prefix_icd10pcs]) AS prefix FROM site_config)
), used AS (
    SELECT concept_cd AS code, count(*) AS n_facts, count(nval_num) AS n_numeric,
           count(DISTINCT patient_num) AS n_patients
    FROM facts SEMI JOIN cohort USING (patient_num)
    GROUP BY ALL
), folds AS (
    SELECT code, translate(regexp_replace(code, '^ +| +\z', '', 'g'),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT code FROM known UNION SELECT code FROM used)
), k AS (
    SELECT * FROM known JOIN folds USING (code)
)
SELECT code AS concept_cd, n_facts, n_numeric, n_patients,
       (folded IN (SELECT folded FROM k)
        OR EXISTS (FROM k WHERE is_prefix AND starts_with(u.folded, k.folded)))::INTEGER AS near_miss,
       rank() OVER (ORDER BY n_patients DESC, n_facts DESC, code) AS priority
FROM (SELECT * FROM used JOIN folds USING (code)) u
WHERE code NOT IN (SELECT code FROM k)
  AND NOT EXISTS (FROM k WHERE is_prefix AND starts_with(u.code, k.code))
