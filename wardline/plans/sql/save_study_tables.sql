SELECT table_name, n_rows FROM $save_extract_tables
UNION ALL SELECT 'DailyCounts', count(*) FROM $daily_counts
UNION ALL SELECT 'ClinicalCourse', count(*) FROM $course_counts
UNION ALL SELECT 'Demographics', count(*) FROM $demographic_counts
UNION ALL SELECT 'Labs', count(*) FROM $lab_statistics
UNION ALL SELECT 'Diagnoses', count(*) FROM $diagnosis_counts
UNION ALL SELECT 'Medications', count(*) FROM $medication_counts
