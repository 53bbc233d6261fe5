WITH offences AS (
    SELECT patient_num, unnest([
        if(death_date > DATE '2021-01-31', 'future_death', NULL),
        if(admission_date > DATE '2021-01-31', 'future_admission', NULL),
        if(death_date < admission_date, 'death_before_admission', NULL),
        if(severe_date < admission_date, 'severe_before_admission', NULL),
        if(severe = 1 AND severe_date IS NULL, 'severe_without_date', NULL),
        if(severe <> 1 AND severe_date IS NOT NULL, 'date_without_severe', NULL)]) AS rule
    FROM cohort
    UNION ALL
    SELECT patient_num, 'no_index_stay'
    FROM cohort ANTI JOIN stays USING (patient_num, admission_date)
    UNION ALL
    SELECT patient_num, 'stay_after_death'
    FROM cohort JOIN stays USING (patient_num) WHERE stays.admission_date > death_date
    UNION ALL
    SELECT patient_num, 'fact_after_death'
    FROM cohort JOIN facts USING (patient_num) WHERE start_date::DATE > death_date
)
SELECT patient_num, rule, count(*) AS n_rows FROM offences WHERE rule IS NOT NULL GROUP BY ALL
