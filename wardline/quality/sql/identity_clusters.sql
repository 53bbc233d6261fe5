WITH RECURSIVE pairs AS (
    SELECT DISTINCT patient_ide, patient_num FROM crosswalk
), links AS (
    SELECT DISTINCT a.patient_num AS here, b.patient_num AS there
    FROM pairs a JOIN pairs b USING (patient_ide)
), reachable (patient_num, reached) AS (
    SELECT here, there FROM links
    UNION
    SELECT patient_num, there FROM reachable JOIN links ON here = reached
), clusters AS (
    SELECT patient_num, min(reached) AS cluster_num FROM reachable GROUP BY ALL
)
SELECT patient_ide, patient_num, cluster_num,
       count(DISTINCT patient_ide) OVER (PARTITION BY cluster_num) AS n_identifiers,
       count(DISTINCT patient_num) OVER (PARTITION BY cluster_num) AS n_numbers
FROM pairs JOIN clusters USING (patient_num)
