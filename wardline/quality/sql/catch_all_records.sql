SELECT patient_num, count(*) AS n_facts, quantile_disc(count(*), 0.5) OVER () AS median_facts,
       count(*) / sum(count(*)) OVER () AS share_of_facts
FROM facts SEMI JOIN cohort USING (patient_num)
GROUP BY patient_num
QUALIFY n_facts > 20 * median_facts
