-- The header of each export, as the exchange format fixes it.
SELECT * FROM (VALUES
    ('summary', 'patient_num,admission_date,days_since_admission,last_discharge_date,still_in_hospital,severe_date,severe,death_date,deceased,sex,age_group,race,race_collected'),
    ('course', 'patient_num,days_since_admission,calendar_date,in_hospital,severe,deceased'),
    ('observations', 'patient_num,days_since_admission,concept_type,concept_code,value'),
    ('mapping', 'patient_num,study_num')
) AS headers (file_name, header)
