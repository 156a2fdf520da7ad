-- FEOL plan merge of the newest FEOL rows into the stored master.
WITH s AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(mapping_tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_1st_grade AS VARCHAR) DESC NULLS LAST, CAST(array_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_1st_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_final_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(feol_start_date AS VARCHAR) DESC NULLS LAST, CAST(feol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_site_id AS VARCHAR) DESC NULLS LAST, CAST(feol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(feol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(feol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(feol_product_code AS VARCHAR) DESC NULLS LAST, CAST(feol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(feol_model_no AS VARCHAR) DESC NULLS LAST, CAST(feol_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(prt_fab_code AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(prt_wo_id AS VARCHAR) DESC NULLS LAST, CAST(prt_product_code AS VARCHAR) DESC NULLS LAST, CAST(prt_model_no AS VARCHAR) DESC NULLS LAST, CAST(prt_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(prt_lot_id AS VARCHAR) DESC NULLS LAST, CAST(prt_glass_id AS VARCHAR) DESC NULLS LAST, CAST(prt_chip_id AS VARCHAR) DESC NULLS LAST, CAST(prt_part_no AS VARCHAR) DESC NULLS LAST, CAST(prt_final_grade AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cell_production_area AS VARCHAR) DESC NULLS LAST, CAST(cell_process_type AS VARCHAR) DESC NULLS LAST, CAST(cf_fab_code AS VARCHAR) DESC NULLS LAST, CAST(cf_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cf_site_id AS VARCHAR) DESC NULLS LAST, CAST(cf_lot_id AS VARCHAR) DESC NULLS LAST, CAST(cf_glass_id AS VARCHAR) DESC NULLS LAST, CAST(cf_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(cf_chip_id AS VARCHAR) DESC NULLS LAST, CAST(cf_wo_id AS VARCHAR) DESC NULLS LAST, CAST(cf_product_code AS VARCHAR) DESC NULLS LAST, CAST(cf_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(cf_model_no AS VARCHAR) DESC NULLS LAST, CAST(cf_part_no AS VARCHAR) DESC NULLS LAST, CAST(cf_final_grade AS VARCHAR) DESC NULLS LAST, CAST(cf_shipping_flag AS VARCHAR) DESC NULLS LAST) AS rn
    FROM feol_moves WHERE event_dtm IS NOT NULL
  ) WHERE rn = 1)
SELECT coalesce(t.tft_chip_id_rrn, s.tft_chip_id_rrn) AS tft_chip_id_rrn,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN 'inserted' WHEN s.tft_chip_id_rrn IS NULL THEN 'kept' ELSE 'updated' END AS origin,
  trim(CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.current_stage WHEN s.tft_chip_id_rrn IS NULL THEN t.current_stage
       WHEN t.current_stage IS NULL OR s.event_dtm >= t.event_dtm THEN s.current_stage ELSE t.current_stage END) AS current_stage,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.event_dtm WHEN s.tft_chip_id_rrn IS NULL THEN t.event_dtm
       WHEN t.event_dtm IS NULL OR s.event_dtm >= t.event_dtm THEN s.event_dtm ELSE t.event_dtm END AS event_dtm,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.array_lot_id WHEN s.tft_chip_id_rrn IS NULL THEN t.array_lot_id
       WHEN t.array_lot_id IS NULL OR t.array_lot_id = '-' THEN s.array_lot_id ELSE t.array_lot_id END AS array_lot_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.tft_glass_id WHEN s.tft_chip_id_rrn IS NULL THEN t.tft_glass_id
       WHEN t.tft_glass_id IS NULL OR t.tft_glass_id = '-' THEN s.tft_glass_id ELSE t.tft_glass_id END AS tft_glass_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.feol_site_id WHEN s.tft_chip_id_rrn IS NULL THEN t.feol_site_id
       WHEN s.feol_site_id IS NULL AND s.event_dtm >= t.event_dtm THEN t.feol_site_id ELSE s.feol_site_id END AS feol_site_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.feol_wo_id WHEN s.tft_chip_id_rrn IS NULL THEN t.feol_wo_id
       WHEN s.feol_wo_id IS NULL AND s.event_dtm >= t.event_dtm THEN t.feol_wo_id ELSE s.feol_wo_id END AS feol_wo_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.cf_lot_id WHEN s.tft_chip_id_rrn IS NULL THEN t.cf_lot_id
       WHEN s.cf_lot_id IS NULL AND s.event_dtm >= t.event_dtm THEN t.cf_lot_id ELSE s.cf_lot_id END AS cf_lot_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.cell_scrap_flag WHEN s.tft_chip_id_rrn IS NULL THEN t.cell_scrap_flag
       WHEN s.cell_scrap_flag_dtm > t.cell_scrap_flag_dtm OR (s.cell_scrap_flag_dtm IS NOT NULL AND t.cell_scrap_flag_dtm IS NULL)
       THEN s.cell_scrap_flag ELSE t.cell_scrap_flag END AS cell_scrap_flag,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.cell_scrap_flag_dtm WHEN s.tft_chip_id_rrn IS NULL THEN t.cell_scrap_flag_dtm
       WHEN s.cell_scrap_flag_dtm > t.cell_scrap_flag_dtm OR (s.cell_scrap_flag_dtm IS NOT NULL AND t.cell_scrap_flag_dtm IS NULL)
       THEN s.cell_scrap_flag_dtm ELSE t.cell_scrap_flag_dtm END AS cell_scrap_flag_dtm,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.feol_start_date ELSE t.feol_start_date END AS feol_start_date
FROM panel_master t FULL OUTER JOIN s ON t.tft_chip_id_rrn = s.tft_chip_id_rrn
