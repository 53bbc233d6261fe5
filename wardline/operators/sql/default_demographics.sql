SELECT patient_num, sex, age_group, if(include_race = 0, 'other', race) AS race,
       include_race AS race_collected
FROM $described_cohort c, site_config
