SELECT patient_num, max(COLUMNS(['sex', 'age_group', 'race'])) FROM demographics GROUP BY ALL
