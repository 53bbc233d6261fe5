WITH RECURSIVE states AS (
    SELECT unnest(['home', 'ward', 'severe', 'dead']) AS state
), days AS (
    SELECT patient_num, calendar_date,
           CASE WHEN deceased = 1 THEN 'dead' WHEN in_hospital = 0 THEN 'home'
                WHEN severe = 1 THEN 'severe' ELSE 'ward' END AS state
    FROM $clinical_course
), moves AS (
    SELECT a.state AS source, b.state AS target, count(*) AS n
    FROM days a JOIN days b ON b.patient_num = a.patient_num AND b.calendar_date = a.calendar_date + 1
    GROUP BY ALL
), rates AS (
    SELECT source, target,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY source), (source = target)::DOUBLE)
               AS rate
    FROM (SELECT a.state AS source, b.state AS target FROM states a, states b) pairs
    LEFT JOIN moves USING (source, target)
), forecast (days_ahead, state, expected_patients) AS (
    SELECT 0, state, count(patient_num)::DOUBLE
    FROM states
    LEFT JOIN (SELECT * FROM days WHERE calendar_date = (SELECT max(d) FROM date_list)) today
        USING (state)
    GROUP BY state
    UNION ALL
    SELECT days_ahead + 1, target, sum(expected_patients * rate)
    FROM forecast JOIN rates ON source = state
    WHERE days_ahead < 28
    GROUP BY ALL
)
SELECT * FROM forecast
