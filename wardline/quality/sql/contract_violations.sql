WITH numbers AS (
    SELECT patient_ide, min(patient_num) AS study_num FROM crosswalk GROUP BY ALL
), drafts AS (
    SELECT t.* REPLACE (study_num AS patient_num)
    FROM (SELECT 'summary' AS table_name, * FROM $patient_summary
          UNION ALL BY NAME SELECT 'course' AS table_name, * FROM $clinical_course
          UNION ALL BY NAME SELECT 'observations' AS table_name, * FROM $patient_observations) t
    LEFT JOIN numbers ON patient_ide = t.patient_num::VARCHAR
), fields AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM drafts)
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), layout AS (
    SELECT table_name, unnest(string_split('siteid,' || header, ',')) AS column_name
    FROM $csv_headers h (table_name, header)
    WHERE table_name <> 'mapping'
), repeats AS (
    SELECT table_name, count(*) AS copies FROM drafts
    WHERE patient_num IS NOT NULL
    GROUP BY table_name, patient_num, concept_type, concept_code,
             if(table_name = 'summary', 0, days_since_admission)
    HAVING copies > 1
)
SELECT table_name, 'null_value' AS rule, column_name,
       count(*) FILTER (fields.table_name IS NOT NULL AND field IS NULL) AS n_rows
FROM layout LEFT JOIN fields USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, 'too_long', column_name, count(*) FILTER (length(field) > 50)
FROM layout LEFT JOIN fields USING (table_name, column_name)
WHERE column_name IN ('siteid', 'sex', 'age_group', 'race', 'concept_type', 'concept_code')
GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate_key', 'key', coalesce(sum(copies), 0)::BIGINT
FROM (SELECT DISTINCT table_name FROM layout) LEFT JOIN repeats USING (table_name)
GROUP BY ALL
