-- All failure-analysis rows of panels tested at FEOL on 2026-03-10 that reached a BEOL fab.
WITH cohort AS (
  SELECT DISTINCT f.tft_chip_id_rrn FROM fma_feed f JOIN panel_master m ON m.tft_chip_id_rrn = f.tft_chip_id_rrn
  WHERE trim(f.process_stage) = 'FEOL' AND f.test_time >= TIMESTAMP '2026-03-10 00:00:00'
    AND f.test_time < TIMESTAMP '2026-03-11 00:00:00' AND m.beol_fab_code IS NOT NULL
)
SELECT fab_code, trim(process_stage) AS process_stage, tft_chip_id_rrn, test_time, fma_time, fma_grade, fma_defect_code, update_dtm
FROM fma_feed WHERE tft_chip_id_rrn IN (SELECT tft_chip_id_rrn FROM cohort)
