WITH pairs AS (
    SELECT DISTINCT p.patient_num, x.patient_num AS candidate
    FROM $identity_study_ids p LEFT JOIN crosswalk x ON x.patient_ide = p.patient_num::VARCHAR
), checked AS (
    SELECT patient_num, min(candidate) AS candidate, count(candidate) AS n_candidates,
           CASE WHEN count(candidate) = 0 THEN 'missing'
                WHEN count(candidate) > 1 THEN 'ambiguous'
                WHEN max(claims) > 1 THEN 'shared'
                ELSE 'ok' END AS status
    FROM (SELECT *, count(*) OVER (PARTITION BY candidate) AS claims FROM pairs)
    GROUP BY patient_num
)
SELECT patient_num, if(status = 'ok', candidate, NULL) AS study_num, n_candidates, status
FROM checked
