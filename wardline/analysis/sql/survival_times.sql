SELECT patient_num, sex, age_group, coalesce(death_date <= DATE '2021-01-31', false) AS died,
       (if(died, death_date, DATE '2021-01-31') - admission_date)::INTEGER AS days
FROM $described_cohort
WHERE admission_date <= DATE '2021-01-31' AND coalesce(death_date >= admission_date, true)
