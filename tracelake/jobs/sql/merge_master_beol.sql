-- BEOL plan merge: strict newest event, lot/glass/grade filled once, carried previous values.
WITH s AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(mapping_tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_1st_grade AS VARCHAR) DESC NULLS LAST, CAST(array_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_1st_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_final_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(feol_start_date AS VARCHAR) DESC NULLS LAST, CAST(feol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_site_id AS VARCHAR) DESC NULLS LAST, CAST(feol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(feol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(feol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(feol_product_code AS VARCHAR) DESC NULLS LAST, CAST(feol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(feol_model_no AS VARCHAR) DESC NULLS LAST, CAST(feol_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(prt_fab_code AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(prt_wo_id AS VARCHAR) DESC NULLS LAST, CAST(prt_product_code AS VARCHAR) DESC NULLS LAST, CAST(prt_model_no AS VARCHAR) DESC NULLS LAST, CAST(prt_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(prt_lot_id AS VARCHAR) DESC NULLS LAST, CAST(prt_glass_id AS VARCHAR) DESC NULLS LAST, CAST(prt_chip_id AS VARCHAR) DESC NULLS LAST, CAST(prt_part_no AS VARCHAR) DESC NULLS LAST, CAST(prt_final_grade AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cell_production_area AS VARCHAR) DESC NULLS LAST, CAST(feol_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_wh_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(beol_start_date AS VARCHAR) DESC NULLS LAST, CAST(beol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_site_id AS VARCHAR) DESC NULLS LAST, CAST(beol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(beol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(beol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(beol_product_code AS VARCHAR) DESC NULLS LAST, CAST(beol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(beol_model_no AS VARCHAR) DESC NULLS LAST, CAST(beol_part_no AS VARCHAR) DESC NULLS LAST, CAST(beol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_final_grade AS VARCHAR) DESC NULLS LAST, CAST(cell_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_source_fab_code AS VARCHAR) DESC NULLS LAST) AS rn
    FROM beol_moves WHERE event_dtm IS NOT NULL
  ) WHERE rn = 1)
SELECT coalesce(t.tft_chip_id_rrn, s.tft_chip_id_rrn) AS tft_chip_id_rrn,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN 'inserted' WHEN s.tft_chip_id_rrn IS NULL THEN 'kept' ELSE 'updated' END AS origin,
  trim(CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.current_stage WHEN s.tft_chip_id_rrn IS NULL THEN t.current_stage
       WHEN t.current_stage IS NULL OR s.event_dtm > t.event_dtm THEN s.current_stage ELSE t.current_stage END) AS current_stage,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.event_dtm WHEN s.tft_chip_id_rrn IS NULL THEN t.event_dtm
       WHEN t.event_dtm IS NULL OR s.event_dtm > t.event_dtm THEN s.event_dtm ELSE t.event_dtm END AS event_dtm,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.array_lot_id WHEN s.tft_chip_id_rrn IS NULL THEN t.array_lot_id
       ELSE coalesce(t.array_lot_id, s.array_lot_id) END AS array_lot_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.tft_glass_id WHEN s.tft_chip_id_rrn IS NULL THEN t.tft_glass_id
       ELSE coalesce(t.tft_glass_id, s.tft_glass_id) END AS tft_glass_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.cell_final_grade WHEN s.tft_chip_id_rrn IS NULL THEN t.cell_final_grade
       ELSE coalesce(t.cell_final_grade, s.cell_final_grade) END AS cell_final_grade,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN NULL WHEN s.tft_chip_id_rrn IS NULL THEN t.grade_change_flag
       ELSE CASE WHEN t.cell_final_grade IS NULL OR t.module_final_grade IS NULL THEN NULL
       WHEN instr('ZP', left(t.cell_final_grade, 1)) > 0 AND instr('NVUS', left(t.module_final_grade, 1)) > 0 THEN 'DOWN'
       WHEN instr('NVUS', left(t.cell_final_grade, 1)) > 0 AND instr('ZP', left(t.module_final_grade, 1)) > 0 THEN 'UP'
       ELSE 'NONE' END END AS grade_change_flag,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.beol_fab_code WHEN s.tft_chip_id_rrn IS NULL THEN t.beol_fab_code
       ELSE s.beol_fab_code END AS beol_fab_code,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.cell_source_fab_code WHEN s.tft_chip_id_rrn IS NULL THEN t.cell_source_fab_code
       WHEN t.beol_fab_code IS NOT NULL AND s.event_dtm >= t.event_dtm THEN t.beol_fab_code ELSE t.cell_source_fab_code END AS cell_source_fab_code,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.cell_input_part_no WHEN s.tft_chip_id_rrn IS NULL THEN t.cell_input_part_no
       WHEN t.beol_part_no IS NOT NULL AND s.event_dtm >= t.event_dtm THEN t.beol_part_no ELSE t.cell_input_part_no END AS cell_input_part_no
FROM panel_master t FULL OUTER JOIN s ON t.tft_chip_id_rrn = s.tft_chip_id_rrn
