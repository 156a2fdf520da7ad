-- Each defect with the latest state of its panel at or before its test time.
WITH defects AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(test_signal_no AS VARCHAR) DESC NULLS LAST, CAST(test_gate_no AS VARCHAR) DESC NULLS LAST, CAST(defect_value AS VARCHAR) DESC NULLS LAST, CAST(test_pox_x AS VARCHAR) DESC NULLS LAST, CAST(test_pox_y AS VARCHAR) DESC NULLS LAST, CAST(test_position AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(repair_flag AS VARCHAR) DESC NULLS LAST, CAST(repair_time AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1
), states AS (
    SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, coalesce(module_final_grade, cell_final_grade, array_final_grade) AS grade FROM panel_master WHERE event_dtm IS NOT NULL
    UNION ALL SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, coalesce(array_final_grade) AS grade FROM array_moves WHERE event_dtm IS NOT NULL
    UNION ALL SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, coalesce(array_final_grade) AS grade FROM feol_moves WHERE event_dtm IS NOT NULL
    UNION ALL SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, coalesce(cell_final_grade, array_final_grade) AS grade FROM beol_moves WHERE event_dtm IS NOT NULL
), found AS (
    SELECT d.*, s.stage AS panel_stage, s.grade AS panel_grade, s.event_dtm AS since, row_number() OVER (
        PARTITION BY d.fab_code, d.process_stage, d.tft_chip_id_rrn, d.test_type, d.test_time, d.defect_code, d.test_signal_no, d.test_gate_no
        ORDER BY s.event_dtm DESC NULLS LAST, coalesce(list_position(['ARRAY', 'FEOL', 'BEOL', 'MODULE'], s.stage), 0) DESC, s.stage DESC NULLS LAST, s.grade DESC NULLS LAST
    ) AS place
    FROM defects d LEFT JOIN states s ON s.tft_chip_id_rrn = d.tft_chip_id_rrn AND s.event_dtm <= d.test_time
)
SELECT fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no, panel_stage, panel_grade, since FROM found WHERE place = 1
