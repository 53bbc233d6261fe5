WITH eligible AS (
    SELECT * FROM cohort
    WHERE DATE '2021-01-31' - admission_date >= 90
      AND coalesce(death_date - admission_date >= 30, true)
), onsets AS (
    SELECT patient_num, severe, concept_code, min(days_since_admission) AS onset
    FROM $diagnoses_icd10 d JOIN eligible USING (patient_num)
    GROUP BY ALL
), counts AS (
    SELECT concept_code, (SELECT count(*) FROM eligible) - count(*) FILTER (onset < 30) AS n_at_risk,
           count(*) FILTER (onset BETWEEN 30 AND 90) AS n_new,
           count(*) FILTER (onset BETWEEN 30 AND 90 AND severe = 1) AS n_new_severe
    FROM onsets
    GROUP BY concept_code
)
SELECT *, n_new / n_at_risk AS incidence FROM counts WHERE n_new > 0
