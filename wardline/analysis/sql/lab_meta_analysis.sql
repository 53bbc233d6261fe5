WITH patients AS (
    SELECT siteid, patient_num, severe FROM received_summary
    QUALIFY count(*) OVER (PARTITION BY siteid, patient_num) = 1
), levels AS (
    SELECT siteid, patient_num, severe, concept_code AS loinc, days_since_admission,
           ln(max(value)) AS level
    FROM received_observations JOIN patients USING (siteid, patient_num)
    WHERE concept_type = 'LAB-LOINC' AND value > 0 AND severe IN (0, 1)
    GROUP BY ALL
), arms AS (
    SELECT siteid, loinc, days_since_admission,
           list(level) FILTER (severe = 1) AS ill, list(level) FILTER (severe = 0) AS other
    FROM levels GROUP BY ALL
), sites AS (
    SELECT loinc, days_since_admission, len(ill) + len(other) AS n,
           list_avg(ill) - list_avg(other) AS effect,
           list_var_samp(ill) / len(ill) + list_var_samp(other) / len(other) AS v
    FROM arms
    WHERE len(ill) > 1 AND len(other) > 1 AND list_unique(ill) + list_unique(other) > 2
), between_sites AS (
    SELECT loinc, days_since_admission,
           if(count(*) = 1, 0, greatest(0,
               (sum(effect ^ 2 / v) - sum(effect / v) ^ 2 / sum(1 / v) - count(*) + 1)
               / (sum(1 / v) - sum(1 / v ^ 2) / sum(1 / v)))) AS tau2
    FROM sites GROUP BY ALL
)
SELECT loinc, days_since_admission, count(*) AS n_sites, sum(n)::BIGINT AS n_patients,
       exp(weighted_avg(effect, 1 / (v + tau2))) AS ratio,
       1 / sqrt(sum(1 / (v + tau2))) AS std_error, tau2
FROM sites JOIN between_sites USING (loinc, days_since_admission)
GROUP BY ALL
