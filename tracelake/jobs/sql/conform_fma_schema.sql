-- Failure-analysis rows cast to the decimal central schema.
SELECT TRY_CAST(fab_code AS DECIMAL(6,0)) AS fab_code, process_stage, tft_chip_id_rrn, tft_chip_id, test_time, fma_time,
  TRY_CAST(judge_cnt AS DECIMAL(3,0)) AS judge_cnt, fma_grade, CAST(NULL AS VARCHAR) AS unified_chip_id, update_dtm
FROM fma_feed
