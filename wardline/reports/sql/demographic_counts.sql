SELECT breakdown, if(breakdown[1] = '1', s.sex, 'all') AS sex,
       if(breakdown[2] = '1', s.age_group, 'all') AS age_group,
       if(breakdown[3] = '1', s.race, 'all') AS race,
       count(*) AS n_patients, count(*) FILTER (severe = 1) AS n_severe,
       count(*) FILTER (deceased = 1) AS n_deceased
FROM $patient_summary s,
     (SELECT unnest(['000', '001', '010', '011', '100', '101', '110', '111']) AS breakdown)
GROUP BY ALL
