SELECT 'cohort' AS table_name,
       unnest(['no_stay', 'no_demographics', 'no_crosswalk', 'off_calendar']) AS rule,
       unnest([count(*) FILTER (patient_num NOT IN (SELECT patient_num FROM stays)),
               count(*) FILTER (patient_num NOT IN (SELECT patient_num FROM demographics)),
               count(*) FILTER (patient_num::VARCHAR NOT IN (SELECT patient_ide FROM crosswalk)),
               count(*) FILTER (admission_date NOT IN (SELECT d FROM date_list))]) AS n_rows,
       count(*) AS table_rows
FROM cohort
UNION ALL
SELECT 'stays', unnest(['repeated', 'reversed', 'future_discharge', 'not_in_cohort']),
       unnest([count(*) - count(DISTINCT (patient_num, admission_date, discharge_date)),
               count(*) FILTER (discharge_date < admission_date),
               count(*) FILTER (discharge_date > DATE '2021-01-31'),
               count(*) FILTER (patient_num NOT IN (SELECT patient_num FROM cohort))]),
       count(*)
FROM stays
UNION ALL
SELECT 'demographics', unnest(['repeated', 'empty', 'not_in_cohort']),
       unnest([count(*) - count(DISTINCT (patient_num, sex, age_group, race)),
               count(*) FILTER (sex IS NULL AND age_group IS NULL AND race IS NULL),
               count(*) FILTER (patient_num NOT IN (SELECT patient_num FROM cohort))]),
       count(*)
FROM demographics
UNION ALL
SELECT 'crosswalk', 'repeated',
       count(*) - count(DISTINCT (patient_ide, patient_ide_source, patient_num)), count(*)
FROM crosswalk
