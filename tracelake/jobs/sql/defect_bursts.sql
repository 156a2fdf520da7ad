-- Runs of defects at one fab and site with no pause over 10 minutes, on three or more panels.
WITH times AS (
    SELECT *, trim(process_stage) AS stage,
        CASE WHEN test_time <= lag(test_time) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
    FROM defect_feed WINDOW w AS (PARTITION BY fab_code, site_id ORDER BY test_time)
), runs AS (
    SELECT *, sum(begins) OVER (PARTITION BY fab_code, site_id ORDER BY test_time ROWS UNBOUNDED PRECEDING) AS run FROM times
)
SELECT fab_code, site_id, min(test_time) AS start_time, max(test_time) AS end_time, count(DISTINCT tft_chip_id_rrn) AS n_panels,
    count(DISTINCT row(stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no)) AS n_defects
FROM runs GROUP BY fab_code, site_id, run HAVING count(DISTINCT tft_chip_id_rrn) >= 3
