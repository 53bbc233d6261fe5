-- Every record of the four exports in both layouts, with the values that order it.
WITH records AS (
    SELECT 'summary' AS file_name, siteid, patient_num, admission_date,
           list_value(UNPACK(COLUMNS(* EXCLUDE (siteid))::VARCHAR)) AS fields
    FROM $patient_summary
    UNION ALL BY NAME
    SELECT 'course' AS file_name, siteid, patient_num, days_since_admission,
           list_value(UNPACK(COLUMNS(* EXCLUDE (siteid))::VARCHAR)) AS fields
    FROM $clinical_course
    UNION ALL BY NAME
    SELECT 'observations' AS file_name, *,
           list_value(UNPACK(COLUMNS(* EXCLUDE (siteid, value))::VARCHAR)) AS fields
    FROM $patient_observations
    UNION ALL BY NAME
    SELECT 'mapping' AS file_name, siteid, patient_num,
           [patient_num::VARCHAR, study_num::VARCHAR] AS fields
    FROM $identity_study_ids
), spelt AS (
    SELECT *, [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f)
               FOR f IN list_prepend(siteid, fields)] AS texts,
           regexp_replace(rtrim(rtrim(value::VARCHAR, '0'), '.'), '^(-?)0\.', '\1.') AS compact
    FROM records
)
SELECT file_name, admission_date, patient_num, concept_type, concept_code, days_since_admission,
       concat_ws(',', array_to_string(texts[2:], ','), value) AS plain_line,
       concat_ws(',', array_to_string(texts, ','), compact) AS site_line
FROM spelt
