-- Legacy row count against the central load (one row per business key of the window).
SELECT e AS expected_rows, a AS actual_rows, e = a AS equal FROM (
  SELECT (SELECT count(*) FROM defect_legacy) AS e,
         (SELECT count(*) FROM (SELECT DISTINCT fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM defect_feed
      WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00'))) AS a)
