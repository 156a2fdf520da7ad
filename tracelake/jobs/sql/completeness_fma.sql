-- Newest failure-analysis site rows of a period missing from a central load that ended earlier.
WITH central AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, judge_cnt, fma_time ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(fma_time AS VARCHAR) DESC NULLS LAST, CAST(mfg_day AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(test_grade AS VARCHAR) DESC NULLS LAST, CAST(fma_grade AS VARCHAR) DESC NULLS LAST, CAST(fma_defect_code AS VARCHAR) DESC NULLS LAST, CAST(judge_cnt AS VARCHAR) DESC NULLS LAST, CAST(signal_no AS VARCHAR) DESC NULLS LAST, CAST(gate_no AS VARCHAR) DESC NULLS LAST, CAST(pox_x AS VARCHAR) DESC NULLS LAST, CAST(pox_y AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
  FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(fma_time AS VARCHAR) DESC NULLS LAST, CAST(mfg_day AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(test_grade AS VARCHAR) DESC NULLS LAST, CAST(fma_grade AS VARCHAR) DESC NULLS LAST, CAST(fma_defect_code AS VARCHAR) DESC NULLS LAST, CAST(judge_cnt AS VARCHAR) DESC NULLS LAST, CAST(signal_no AS VARCHAR) DESC NULLS LAST, CAST(gate_no AS VARCHAR) DESC NULLS LAST, CAST(pox_x AS VARCHAR) DESC NULLS LAST, CAST(pox_y AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM fma_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-03-12 00:00:00')
  ) WHERE rn = 1)) WHERE rn = 1),
src AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, judge_cnt, fma_time ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(fma_time AS VARCHAR) DESC NULLS LAST, CAST(mfg_day AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(test_grade AS VARCHAR) DESC NULLS LAST, CAST(fma_grade AS VARCHAR) DESC NULLS LAST, CAST(fma_defect_code AS VARCHAR) DESC NULLS LAST, CAST(judge_cnt AS VARCHAR) DESC NULLS LAST, CAST(signal_no AS VARCHAR) DESC NULLS LAST, CAST(gate_no AS VARCHAR) DESC NULLS LAST, CAST(pox_x AS VARCHAR) DESC NULLS LAST, CAST(pox_y AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM fma_feed WHERE update_dtm >= TIMESTAMP '2026-03-11 00:00:00' AND update_dtm < TIMESTAMP '2026-03-13 00:00:00')
  ) WHERE rn = 1)
SELECT fab_code, process_stage, tft_chip_id_rrn, judge_cnt, fma_time, update_dtm FROM src s WHERE NOT EXISTS (SELECT 1 FROM central c WHERE c.fab_code = s.fab_code AND c.process_stage = s.process_stage AND c.tft_chip_id_rrn = s.tft_chip_id_rrn AND c.judge_cnt = s.judge_cnt AND c.fma_time = s.fma_time)
