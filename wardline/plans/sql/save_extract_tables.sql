WITH saved AS (
    SELECT 'LocalPatientSummary' AS table_name, patient_num, days_since_admission AS day
    FROM $patient_summary
    UNION ALL
    SELECT 'LocalPatientClinicalCourse', patient_num, days_since_admission FROM $clinical_course
    UNION ALL
    SELECT 'LocalPatientObservations', patient_num, days_since_admission FROM $patient_observations
    UNION ALL
    SELECT 'LocalPatientMapping', patient_num, 0 FROM $identity_study_ids
), names AS (
    SELECT 'LocalPatient' || unnest(['Summary', 'ClinicalCourse', 'Observations', 'Mapping'])
               AS table_name
)
SELECT table_name, count(patient_num) AS n_rows, count(DISTINCT patient_num) AS n_patients,
       count(patient_num) AS n_stamped, coalesce(sum(day), 0)::BIGINT AS day_total
FROM names LEFT JOIN saved USING (table_name)
GROUP BY ALL
