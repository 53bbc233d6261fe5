SELECT d AS calendar_date, count(patient_num) AS cumulative_patients,
       count(*) FILTER (severe = 1) AS cumulative_severe,
       count(*) FILTER (deceased = 1) AS cumulative_dead,
       count(*) FILTER (c.in_hospital = 1) AS in_hospital,
       count(*) FILTER (c.in_hospital = 1 AND severe = 1) AS in_hospital_severe
FROM date_list LEFT JOIN $clinical_course c ON c.calendar_date = d
GROUP BY d
