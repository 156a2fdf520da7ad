-- Defect history of every panel scrapped at module stage.
SELECT tft_chip_id_rrn, fab_code, trim(process_stage) AS process_stage, test_type, test_time, defect_code, grade, update_dtm
FROM defect_feed
WHERE tft_chip_id_rrn IN (SELECT tft_chip_id_rrn FROM scrap_feed WHERE trim(process_stage) = 'MODULE' AND tft_chip_id_rrn IS NOT NULL)
