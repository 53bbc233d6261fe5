SELECT patient_num,
       (SELECT max(code) FROM code_map
        WHERE local_code = sex_cd AND code IN ('female', 'male')) AS sex,
       age_group,
       (SELECT max(code) FROM code_map
        WHERE local_code = race_cd
          AND code NOT IN ('female', 'male', 'inpatient', 'covidpos')) AS race
FROM patients
