SELECT * REPLACE (coalesce(severe_date, DATE '1900-01-01') AS severe_date,
                  coalesce(death_date, DATE '1900-01-01') AS death_date),
       (cohort.death_date IS NOT NULL)::INTEGER AS deceased
FROM cohort
