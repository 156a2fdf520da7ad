-- Central defect rows paired with legacy rows; a legacy '-' also matches a new NULL.
WITH n AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(test_signal_no AS VARCHAR) DESC NULLS LAST, CAST(test_gate_no AS VARCHAR) DESC NULLS LAST, CAST(defect_value AS VARCHAR) DESC NULLS LAST, CAST(test_pox_x AS VARCHAR) DESC NULLS LAST, CAST(test_pox_y AS VARCHAR) DESC NULLS LAST, CAST(test_position AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(repair_flag AS VARCHAR) DESC NULLS LAST, CAST(repair_time AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1),
l AS (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_legacy)
SELECT n.fab_code, n.process_stage, n.tft_chip_id_rrn, n.test_type, n.test_time, n.defect_code, n.test_signal_no, n.test_gate_no,
  n.test_position, n.grade AS new_grade, l.grade AS legacy_grade, l.fab_code IS NOT NULL AS matched
FROM n LEFT JOIN l ON n.fab_code = l.fab_code AND n.process_stage = l.process_stage AND n.tft_chip_id_rrn = l.tft_chip_id_rrn
  AND n.test_type = l.test_type AND n.test_time = l.test_time AND n.test_signal_no = l.test_signal_no AND n.test_gate_no = l.test_gate_no
  AND (n.defect_code = l.defect_code OR (l.defect_code = '-' AND n.defect_code IS NULL))
  AND (n.test_position = l.test_position OR (l.test_position = '-' AND n.test_position IS NULL))
