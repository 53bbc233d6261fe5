SELECT concept_cd, coalesce(month, 'all') AS fact_month, count(*) AS n_facts,
       count(DISTINCT patient_num) AS n_patients
FROM (SELECT *, strftime(start_date, '%Y-%m') AS month FROM facts)
GROUP BY concept_cd, ROLLUP (month)
