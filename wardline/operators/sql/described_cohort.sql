SELECT c.patient_num, c.admission_date, c.severe, c.severe_date, c.death_date,
       coalesce(max(d.sex), 'other') AS sex,
       coalesce(max(d.age_group), 'other') AS age_group,
       coalesce(max(d.race), 'other') AS race
FROM cohort c LEFT JOIN demographics d USING (patient_num)
GROUP BY ALL
