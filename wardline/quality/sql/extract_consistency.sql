WITH summary AS $patient_summary,
course AS $clinical_course,
observations AS $patient_observations,
last_days AS (
    SELECT * FROM course QUALIFY calendar_date = max(calendar_date) OVER (PARTITION BY patient_num)
), findings AS (
    SELECT patient_num, 'not_in_summary' AS rule FROM observations ANTI JOIN summary USING (patient_num)
    UNION SELECT patient_num, 'no_course' FROM summary ANTI JOIN course USING (patient_num)
    UNION SELECT patient_num, 'no_observations' FROM summary ANTI JOIN observations USING (patient_num)
    UNION SELECT patient_num, 'course_lacks_days' FROM course
          QUALIFY days_since_admission >= rank() OVER (PARTITION BY patient_num ORDER BY calendar_date)
    UNION SELECT patient_num, 'in_hospital_after_death' FROM course
          QUALIFY in_hospital * lag(deceased) OVER (PARTITION BY patient_num ORDER BY calendar_date) = 1
    UNION SELECT patient_num, unnest([
              if(l.days_since_admission <> s.days_since_admission, 'follow_up_differs', NULL),
              if(in_hospital <> still_in_hospital, 'hospital_status_differs', NULL),
              if(l.severe <> s.severe, 'severe_differs', NULL),
              if(l.deceased <> s.deceased, 'deceased_differs', NULL)])
          FROM summary s JOIN last_days l USING (patient_num)
)
SELECT * FROM findings WHERE rule IS NOT NULL
