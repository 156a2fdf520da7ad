-- An earlier scrap load against the full one, strict and relaxed profiles, per fab, site and stage.
WITH e AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(scrap_mfg_day AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(scrap_code AS VARCHAR) DESC NULLS LAST, CAST(scrap_desc AS VARCHAR) DESC NULLS LAST, CAST(wo_id AS VARCHAR) DESC NULLS LAST, CAST(part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_grade AS VARCHAR) DESC NULLS LAST, CAST(module_final_grade AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM scrap_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-03-20 00:00:00')
  ) WHERE rn = 1) WHERE scrap_mfg_day BETWEEN TIMESTAMP '2026-03-10 07:00:00' AND TIMESTAMP '2026-03-17 07:00:00'),
a AS (SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(scrap_mfg_day AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(scrap_code AS VARCHAR) DESC NULLS LAST, CAST(scrap_desc AS VARCHAR) DESC NULLS LAST, CAST(wo_id AS VARCHAR) DESC NULLS LAST, CAST(part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_grade AS VARCHAR) DESC NULLS LAST, CAST(module_final_grade AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM scrap_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1) WHERE scrap_mfg_day BETWEEN TIMESTAMP '2026-03-10 07:00:00' AND TIMESTAMP '2026-03-17 07:00:00'),
p AS (SELECT e.fab_code, e.site_id, e.process_stage, (date_trunc('second', e.event_dtm) IS DISTINCT FROM date_trunc('second', a.event_dtm) OR e.scrap_code IS DISTINCT FROM a.scrap_code OR e.scrap_desc IS DISTINCT FROM a.scrap_desc OR e.wo_id IS DISTINCT FROM a.wo_id OR e.part_no IS DISTINCT FROM a.part_no OR e.cell_grade IS DISTINCT FROM a.cell_grade OR e.module_final_grade IS DISTINCT FROM a.module_final_grade OR e.unscrap_flag IS DISTINCT FROM a.unscrap_flag OR date_trunc('second', e.unscrap_flag_dtm) IS DISTINCT FROM date_trunc('second', a.unscrap_flag_dtm)) AS strict_ng, (e.scrap_code IS DISTINCT FROM a.scrap_code OR e.cell_grade IS DISTINCT FROM a.cell_grade OR e.unscrap_flag IS DISTINCT FROM a.unscrap_flag) AS relaxed_ng
      FROM e LEFT JOIN a ON e.fab_code = a.fab_code AND e.process_stage = a.process_stage AND e.tft_chip_id_rrn = a.tft_chip_id_rrn)
SELECT 'strict' AS profile, fab_code, site_id, process_stage, count(*) AS n FROM p WHERE strict_ng GROUP BY ALL
UNION ALL
SELECT 'relaxed', fab_code, site_id, process_stage, count(*) FROM p WHERE relaxed_ng GROUP BY ALL
