SELECT file_name, 0::BIGINT AS line_no, header AS line FROM $csv_headers
UNION ALL
SELECT file_name,
       rank() OVER (PARTITION BY file_name ORDER BY admission_date, patient_num,
                    concept_type, concept_code, days_since_admission),
       plain_line
FROM $csv_records
