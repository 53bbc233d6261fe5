WITH days AS (
    SELECT unnest(generate_series(min(admission_date), DATE '2021-01-31', INTERVAL 1 DAY))::DATE AS d
    FROM cohort
)
SELECT d, (d IN (SELECT d FROM date_list))::INTEGER AS listed,
       (SELECT count(*) FROM cohort WHERE admission_date <= d) AS n_followed
FROM days
