-- Newest scrap site rows of a period missing from a central load that ended earlier.
WITH central AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(scrap_mfg_day AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(scrap_code AS VARCHAR) DESC NULLS LAST, CAST(scrap_desc AS VARCHAR) DESC NULLS LAST, CAST(wo_id AS VARCHAR) DESC NULLS LAST, CAST(part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_grade AS VARCHAR) DESC NULLS LAST, CAST(module_final_grade AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM scrap_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-03-12 00:00:00')
  ) WHERE rn = 1),
src AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(scrap_mfg_day AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(scrap_code AS VARCHAR) DESC NULLS LAST, CAST(scrap_desc AS VARCHAR) DESC NULLS LAST, CAST(wo_id AS VARCHAR) DESC NULLS LAST, CAST(part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_grade AS VARCHAR) DESC NULLS LAST, CAST(module_final_grade AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM scrap_feed WHERE update_dtm >= TIMESTAMP '2026-03-11 00:00:00' AND update_dtm < TIMESTAMP '2026-03-13 00:00:00')
  ) WHERE rn = 1)
SELECT fab_code, process_stage, tft_chip_id_rrn, update_dtm FROM src s WHERE NOT EXISTS (SELECT 1 FROM central c WHERE c.fab_code = s.fab_code AND c.process_stage = s.process_stage AND c.tft_chip_id_rrn = s.tft_chip_id_rrn)
