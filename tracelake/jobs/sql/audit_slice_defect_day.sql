-- Defect rows tested on the audit day two days before 2026-03-16 08:40.
SELECT fab_code, trim(process_stage) AS process_stage, site_id, tft_chip_id_rrn, test_type, test_time, defect_code, update_dtm
FROM defect_feed
WHERE test_time >= TIMESTAMP '2026-03-14 00:00:00' AND test_time < TIMESTAMP '2026-03-15 00:00:00'
