SELECT patient_num,
       count(*) FILTER (d.calendar_date = i.calendar_date) AS n_both,
       count(*) FILTER (i.calendar_date IS NULL) AS n_dense_only,
       count(*) FILTER (d.calendar_date IS NULL) AS n_inpatient_only,
       count(*) FILTER (d.severe <> i.severe) AS n_severe_differs,
       count(*) FILTER (d.deceased <> i.deceased) AS n_deceased_differs,
       max(days_since_admission) FILTER (d.severe <> i.severe OR d.deceased <> i.deceased)
           AS last_differing_day
FROM $clinical_course d FULL JOIN $inpatient_course i USING (patient_num, days_since_admission)
GROUP BY ALL
