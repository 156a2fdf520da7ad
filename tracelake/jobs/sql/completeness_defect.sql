-- Newest cell-stage site defect rows of a period with no equal row in the legacy copy.
WITH src AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(test_signal_no AS VARCHAR) DESC NULLS LAST, CAST(test_gate_no AS VARCHAR) DESC NULLS LAST, CAST(defect_value AS VARCHAR) DESC NULLS LAST, CAST(test_pox_x AS VARCHAR) DESC NULLS LAST, CAST(test_pox_y AS VARCHAR) DESC NULLS LAST, CAST(test_position AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(repair_flag AS VARCHAR) DESC NULLS LAST, CAST(repair_time AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_feed WHERE update_dtm >= TIMESTAMP '2026-03-07 16:00:00' AND update_dtm < TIMESTAMP '2026-03-07 19:00:00' AND trim(process_stage) IN ('BEOL', 'FEOL', 'CELL'))
  ) WHERE rn = 1),
central AS (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_legacy WHERE trim(process_stage) IN ('BEOL', 'FEOL', 'CELL'))
SELECT process_stage, fab_code, tft_chip_id, array_lot_id, test_time, defect_code, test_signal_no, test_gate_no, create_dtm, update_dtm
FROM src s WHERE NOT EXISTS (
  SELECT 1 FROM central c WHERE c.process_stage = s.process_stage AND c.fab_code = s.fab_code AND c.tft_chip_id = s.tft_chip_id
    AND c.array_lot_id = s.array_lot_id AND c.test_time = s.test_time AND c.defect_code = s.defect_code
    AND c.test_signal_no = s.test_signal_no AND c.test_gate_no = s.test_gate_no)
