WITH valid AS (
    SELECT DISTINCT * FROM stays WHERE discharge_date >= admission_date
), covered AS (
    SELECT DISTINCT patient_num,
           unnest(generate_series(admission_date, discharge_date, INTERVAL 1 DAY))::DATE AS d
    FROM valid
), runs AS (
    SELECT patient_num, min(d) AS start_date, max(d) AS end_date, count(*)::INTEGER AS n_days
    FROM (SELECT *, d - (rank() OVER (PARTITION BY patient_num ORDER BY d))::INTEGER AS run
          FROM covered)
    GROUP BY patient_num, run
)
SELECT patient_num,
       (rank() OVER (PARTITION BY patient_num ORDER BY start_date))::INTEGER AS episode_no,
       start_date, end_date, n_days,
       (SELECT count(*) FROM valid v
        WHERE v.patient_num = runs.patient_num AND admission_date BETWEEN start_date AND end_date)
           AS n_stays
FROM runs
