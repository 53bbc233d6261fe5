WITH counted AS (
    SELECT s.* FROM stays s JOIN cohort c USING (patient_num)
    WHERE s.admission_date >= c.admission_date
), episodes AS (
    WITH stays AS (SELECT * FROM counted) SELECT * FROM $hospital_episodes
)
SELECT date_trunc('month', one.end_date)::DATE AS discharge_month, severe, count(*) AS n_discharged,
       count(two.start_date) AS n_readmitted, n_readmitted / n_discharged AS readmission_rate,
       avg(one.n_days) AS mean_days
FROM cohort c
JOIN episodes one ON one.patient_num = c.patient_num AND one.episode_no = 1
LEFT JOIN episodes two
    ON two.patient_num = c.patient_num AND two.episode_no = 2 AND two.start_date <= one.end_date + 30
WHERE one.end_date <= DATE '2021-01-01' AND coalesce(death_date > one.end_date, true)
GROUP BY 1, 2
