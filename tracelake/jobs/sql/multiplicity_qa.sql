-- QA keys (with judge criterion) whose counts differ between distinct site rows and the central load.
WITH e AS (SELECT fab_code, process_stage, tft_chip_id_rrn, test_time, judge_crit, count(*) AS n FROM (
    SELECT DISTINCT * REPLACE (trim(process_stage) AS process_stage) FROM qa_feed
    WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  GROUP BY ALL),
central AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_time ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(chip_labels AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(mfg_day AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(tool_id AS VARCHAR) DESC NULLS LAST, CAST(op_id AS VARCHAR) DESC NULLS LAST, CAST(judge_crit AS VARCHAR) DESC NULLS LAST, CAST(pre_grade AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(judge_cnt AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(defect_value AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM qa_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1),
a AS (SELECT fab_code, process_stage, tft_chip_id_rrn, test_time, judge_crit, count(*) AS n FROM central GROUP BY ALL)
SELECT coalesce(e.fab_code, a.fab_code) AS fab_code, coalesce(e.process_stage, a.process_stage) AS process_stage,
  coalesce(e.tft_chip_id_rrn, a.tft_chip_id_rrn) AS tft_chip_id_rrn, coalesce(e.test_time, a.test_time) AS test_time,
  coalesce(e.judge_crit, a.judge_crit) AS judge_crit, coalesce(e.n, 0) AS expected_rows, coalesce(a.n, 0) AS actual_rows
FROM e FULL OUTER JOIN a ON e.fab_code IS NOT DISTINCT FROM a.fab_code AND e.process_stage IS NOT DISTINCT FROM a.process_stage
  AND e.tft_chip_id_rrn IS NOT DISTINCT FROM a.tft_chip_id_rrn AND e.test_time IS NOT DISTINCT FROM a.test_time
  AND e.judge_crit IS NOT DISTINCT FROM a.judge_crit
WHERE coalesce(e.n, 0) <> coalesce(a.n, 0)
