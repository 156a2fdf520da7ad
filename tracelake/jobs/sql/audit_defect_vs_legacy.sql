-- Failing-column signatures per fab and stage of the daily defect audit.
WITH t AS (SELECT replace(coalesce(CAST(fab_code AS VARCHAR), ''), '-', '') AS fab_code,
    replace(coalesce(trim(process_stage), ''), '-', '') AS process_stage,
    replace(coalesce(site_type, ''), '-', '') AS site_type, replace(coalesce(site_id, ''), '-', '') AS site_id,
    replace(coalesce(CAST(tft_chip_id_rrn AS VARCHAR), ''), '-', '') AS tft_chip_id_rrn,
    replace(coalesce(array_lot_id, ''), '-', '') AS array_lot_id, replace(coalesce(tft_glass_id, ''), '-', '') AS tft_glass_id,
    replace(coalesce(tft_chip_id, ''), '-', '') AS tft_chip_id, date_trunc('second', test_time) AS test_time,
    replace(coalesce(test_type, ''), '-', '') AS test_type, replace(coalesce(defect_code, ''), '-', '') AS defect_code,
    CAST(round(test_signal_no) AS DECIMAL(38,0)) AS test_signal_no, CAST(round(test_gate_no) AS DECIMAL(38,0)) AS test_gate_no,
    CAST(round(defect_value) AS DECIMAL(38,0)) AS defect_value, CAST(round(test_pox_x) AS DECIMAL(38,0)) AS test_pox_x,
    CAST(round(test_pox_y) AS DECIMAL(38,0)) AS test_pox_y, replace(coalesce(test_position, ''), '-', '') AS test_position,
    replace(coalesce(grade, ''), '-', '') AS grade, replace(coalesce(repair_flag, ''), '-', '') AS repair_flag,
    date_trunc('second', repair_time) AS repair_time
  FROM (SELECT * FROM defect_legacy WHERE legacy_loaded_at <= TIMESTAMP '2026-03-16 00:00:00') WHERE test_time >= TIMESTAMP '2026-03-14 00:00:00' AND test_time < TIMESTAMP '2026-03-15 00:00:00'),
s AS (SELECT replace(coalesce(CAST(fab_code AS VARCHAR), ''), '-', '') AS fab_code,
    replace(coalesce(trim(process_stage), ''), '-', '') AS process_stage,
    replace(coalesce(site_type, ''), '-', '') AS site_type, replace(coalesce(site_id, ''), '-', '') AS site_id,
    replace(coalesce(CAST(tft_chip_id_rrn AS VARCHAR), ''), '-', '') AS tft_chip_id_rrn,
    replace(coalesce(array_lot_id, ''), '-', '') AS array_lot_id, replace(coalesce(tft_glass_id, ''), '-', '') AS tft_glass_id,
    replace(coalesce(tft_chip_id, ''), '-', '') AS tft_chip_id, date_trunc('second', test_time) AS test_time,
    replace(coalesce(test_type, ''), '-', '') AS test_type, replace(coalesce(defect_code, ''), '-', '') AS defect_code,
    CAST(round(test_signal_no) AS DECIMAL(38,0)) AS test_signal_no, CAST(round(test_gate_no) AS DECIMAL(38,0)) AS test_gate_no,
    CAST(round(defect_value) AS DECIMAL(38,0)) AS defect_value, CAST(round(test_pox_x) AS DECIMAL(38,0)) AS test_pox_x,
    CAST(round(test_pox_y) AS DECIMAL(38,0)) AS test_pox_y, replace(coalesce(test_position, ''), '-', '') AS test_position,
    replace(coalesce(grade, ''), '-', '') AS grade, replace(coalesce(repair_flag, ''), '-', '') AS repair_flag,
    date_trunc('second', repair_time) AS repair_time
  FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(test_signal_no AS VARCHAR) DESC NULLS LAST, CAST(test_gate_no AS VARCHAR) DESC NULLS LAST, CAST(defect_value AS VARCHAR) DESC NULLS LAST, CAST(test_pox_x AS VARCHAR) DESC NULLS LAST, CAST(test_pox_y AS VARCHAR) DESC NULLS LAST, CAST(test_position AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(repair_flag AS VARCHAR) DESC NULLS LAST, CAST(repair_time AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1) WHERE test_time >= TIMESTAMP '2026-03-14 00:00:00' AND test_time < TIMESTAMP '2026-03-15 00:00:00'),
p AS (
  SELECT t.*, list_filter([CASE WHEN coalesce((t.site_id IS NULL) <> (s.site_id IS NULL) OR t.site_id <> s.site_id, false) THEN 'site_id' END, CASE WHEN coalesce((t.tft_chip_id IS NULL) <> (s.tft_chip_id IS NULL) OR t.tft_chip_id <> s.tft_chip_id, false) THEN 'tft_chip_id' END, CASE WHEN coalesce((t.grade IS NULL) <> (s.grade IS NULL) OR t.grade <> s.grade, false) THEN 'grade' END, CASE WHEN coalesce((t.repair_flag IS NULL) <> (s.repair_flag IS NULL) OR t.repair_flag <> s.repair_flag, false) THEN 'repair_flag' END, CASE WHEN coalesce((t.repair_time IS NULL) <> (s.repair_time IS NULL) OR t.repair_time <> s.repair_time, false) THEN 'repair_time' END, CASE WHEN coalesce((s.test_pox_x IS NULL AND t.test_pox_x IS NOT NULL AND t.test_pox_x <> 0) OR (t.test_pox_x IS NULL AND s.test_pox_x IS NOT NULL) OR t.test_pox_x <> s.test_pox_x, false) THEN 'test_pox_x' END, CASE WHEN coalesce((s.test_pox_y IS NULL AND t.test_pox_y IS NOT NULL AND t.test_pox_y <> 0) OR (t.test_pox_y IS NULL AND s.test_pox_y IS NOT NULL) OR t.test_pox_y <> s.test_pox_y, false) THEN 'test_pox_y' END], lambda x: x IS NOT NULL) AS failing,
    s.grade AS s_grade, s.repair_time AS s_repair_time, s.test_pox_x AS s_test_pox_x,
    (t.grade IS NULL) AS tn_grade, (s.grade IS NULL) AS sn_grade, (t.repair_time IS NULL) AS tn_repair_time, (s.repair_time IS NULL) AS sn_repair_time, (t.test_pox_x IS NULL) AS tn_test_pox_x, (s.test_pox_x IS NULL) AS sn_test_pox_x
  FROM t LEFT JOIN s ON t.fab_code IS NOT DISTINCT FROM s.fab_code AND t.process_stage IS NOT DISTINCT FROM s.process_stage AND t.tft_chip_id_rrn IS NOT DISTINCT FROM s.tft_chip_id_rrn AND t.test_type IS NOT DISTINCT FROM s.test_type AND t.test_time IS NOT DISTINCT FROM s.test_time AND t.defect_code IS NOT DISTINCT FROM s.defect_code AND t.test_signal_no IS NOT DISTINCT FROM s.test_signal_no AND t.test_gate_no IS NOT DISTINCT FROM s.test_gate_no AND t.defect_value IS NOT DISTINCT FROM s.defect_value AND t.test_position IS NOT DISTINCT FROM s.test_position
)
SELECT fab_code, process_stage, failing, count(*) AS n FROM p WHERE len(failing) > 0 GROUP BY ALL
