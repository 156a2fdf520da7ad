-- Per master panel: distinct business keys per feed holding its chip key.
WITH d AS (SELECT tft_chip_id_rrn, count(*) AS n FROM (SELECT DISTINCT tft_chip_id_rrn, fab_code, trim(process_stage), test_type,
             test_time, defect_code, test_signal_no, test_gate_no FROM defect_feed WHERE tft_chip_id_rrn IS NOT NULL) GROUP BY 1),
t AS (SELECT tft_chip_id_rrn, count(*) AS n FROM (SELECT DISTINCT tft_chip_id_rrn, fab_code, trim(process_stage), test_type, test_time
             FROM test_feed WHERE tft_chip_id_rrn IS NOT NULL) GROUP BY 1),
q AS (SELECT tft_chip_id_rrn, count(*) AS n FROM (SELECT DISTINCT tft_chip_id_rrn, fab_code, trim(process_stage), test_time
             FROM qa_feed WHERE tft_chip_id_rrn IS NOT NULL) GROUP BY 1),
f AS (SELECT tft_chip_id_rrn, count(*) AS n FROM (SELECT DISTINCT tft_chip_id_rrn, fab_code, trim(process_stage), judge_cnt, fma_time
             FROM fma_feed WHERE tft_chip_id_rrn IS NOT NULL) GROUP BY 1),
s AS (SELECT tft_chip_id_rrn, count(*) AS n FROM (SELECT DISTINCT tft_chip_id_rrn, fab_code, trim(process_stage)
             FROM scrap_feed WHERE tft_chip_id_rrn IS NOT NULL) GROUP BY 1)
SELECT m.tft_chip_id_rrn, m.current_stage, coalesce(d.n, 0) AS n_defect, coalesce(t.n, 0) AS n_test, coalesce(q.n, 0) AS n_qa,
  coalesce(f.n, 0) AS n_fma, coalesce(s.n, 0) AS n_scrap
FROM panel_master m
LEFT JOIN d USING (tft_chip_id_rrn) LEFT JOIN t USING (tft_chip_id_rrn) LEFT JOIN q USING (tft_chip_id_rrn)
LEFT JOIN f USING (tft_chip_id_rrn) LEFT JOIN s USING (tft_chip_id_rrn)
