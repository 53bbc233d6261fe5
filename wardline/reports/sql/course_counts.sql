SELECT days_since_admission, count(*) AS n_in_hospital,
       count(*) FILTER (severe = 1) AS n_ever_severe,
       count(*) FILTER (deceased = 1) AS n_ever_deceased
FROM $inpatient_course
GROUP BY ALL
