-- The prepared tables take the names of the given ones, so that the usual definitions read them.
WITH admitted AS $index_cohort,
ventilated AS (
    WITH cohort AS (SELECT * FROM admitted)
    SELECT patient_num, min(start_date)::DATE AS severe_date FROM $ventilation_facts GROUP BY ALL
), cohort AS (
    SELECT patient_num, admission_date, (severe_date IS NOT NULL)::INTEGER AS severe, severe_date,
           death_date
    FROM admitted LEFT JOIN ventilated USING (patient_num) LEFT JOIN patients USING (patient_num)
),
stays AS $inpatient_stays,
demographics AS $recode_demographics
SELECT s.*, t.course_rows, t.observation_rows
FROM $patient_summary s JOIN $patient_totals t USING (patient_num)
