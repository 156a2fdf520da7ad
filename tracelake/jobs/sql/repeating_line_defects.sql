-- Lines with defects on two or more panels of a fab and stage, over the newest version of each defect.
WITH defects AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(test_signal_no AS VARCHAR) DESC NULLS LAST, CAST(test_gate_no AS VARCHAR) DESC NULLS LAST, CAST(defect_value AS VARCHAR) DESC NULLS LAST, CAST(test_pox_x AS VARCHAR) DESC NULLS LAST, CAST(test_pox_y AS VARCHAR) DESC NULLS LAST, CAST(test_position AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(repair_flag AS VARCHAR) DESC NULLS LAST, CAST(repair_time AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1
), hits AS (
    SELECT *, 'signal' AS line, CAST(test_signal_no AS DOUBLE) AS line_no FROM defects
    UNION ALL
    SELECT *, 'gate' AS line, CAST(test_gate_no AS DOUBLE) AS line_no FROM defects
)
SELECT CAST(fab_code AS DECIMAL(6,0)) AS fab_code, process_stage, line, line_no,
    count(DISTINCT tft_chip_id_rrn) AS n_panels, count(*) AS n_defects, min(test_time) AS first_time, max(test_time) AS last_time
FROM hits
WHERE tft_chip_id_rrn IS NOT NULL AND line_no IS NOT NULL AND NOT isnan(line_no)
GROUP BY ALL
HAVING count(DISTINCT tft_chip_id_rrn) >= 2
