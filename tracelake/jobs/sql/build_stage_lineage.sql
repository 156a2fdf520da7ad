-- Route (fab per stage per panel) left-joined to each stage's newest rows; later stages by mapping key.
WITH ra AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, array_fab_code DESC NULLS LAST, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM array_moves WHERE event_dtm IS NOT NULL) WHERE rn = 1),
rf AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, feol_fab_code DESC NULLS LAST, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(mapping_tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_1st_grade AS VARCHAR) DESC NULLS LAST, CAST(array_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_1st_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_final_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(feol_start_date AS VARCHAR) DESC NULLS LAST, CAST(feol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_site_id AS VARCHAR) DESC NULLS LAST, CAST(feol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(feol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(feol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(feol_product_code AS VARCHAR) DESC NULLS LAST, CAST(feol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(feol_model_no AS VARCHAR) DESC NULLS LAST, CAST(feol_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(prt_fab_code AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(prt_wo_id AS VARCHAR) DESC NULLS LAST, CAST(prt_product_code AS VARCHAR) DESC NULLS LAST, CAST(prt_model_no AS VARCHAR) DESC NULLS LAST, CAST(prt_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(prt_lot_id AS VARCHAR) DESC NULLS LAST, CAST(prt_glass_id AS VARCHAR) DESC NULLS LAST, CAST(prt_chip_id AS VARCHAR) DESC NULLS LAST, CAST(prt_part_no AS VARCHAR) DESC NULLS LAST, CAST(prt_final_grade AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cell_production_area AS VARCHAR) DESC NULLS LAST, CAST(cell_process_type AS VARCHAR) DESC NULLS LAST, CAST(cf_fab_code AS VARCHAR) DESC NULLS LAST, CAST(cf_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cf_site_id AS VARCHAR) DESC NULLS LAST, CAST(cf_lot_id AS VARCHAR) DESC NULLS LAST, CAST(cf_glass_id AS VARCHAR) DESC NULLS LAST, CAST(cf_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(cf_chip_id AS VARCHAR) DESC NULLS LAST, CAST(cf_wo_id AS VARCHAR) DESC NULLS LAST, CAST(cf_product_code AS VARCHAR) DESC NULLS LAST, CAST(cf_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(cf_model_no AS VARCHAR) DESC NULLS LAST, CAST(cf_part_no AS VARCHAR) DESC NULLS LAST, CAST(cf_final_grade AS VARCHAR) DESC NULLS LAST, CAST(cf_shipping_flag AS VARCHAR) DESC NULLS LAST) AS rn
    FROM feol_moves WHERE event_dtm IS NOT NULL) WHERE rn = 1),
rb AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, beol_fab_code DESC NULLS LAST, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(mapping_tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_1st_grade AS VARCHAR) DESC NULLS LAST, CAST(array_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_1st_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_final_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(feol_start_date AS VARCHAR) DESC NULLS LAST, CAST(feol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_site_id AS VARCHAR) DESC NULLS LAST, CAST(feol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(feol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(feol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(feol_product_code AS VARCHAR) DESC NULLS LAST, CAST(feol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(feol_model_no AS VARCHAR) DESC NULLS LAST, CAST(feol_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(prt_fab_code AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(prt_wo_id AS VARCHAR) DESC NULLS LAST, CAST(prt_product_code AS VARCHAR) DESC NULLS LAST, CAST(prt_model_no AS VARCHAR) DESC NULLS LAST, CAST(prt_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(prt_lot_id AS VARCHAR) DESC NULLS LAST, CAST(prt_glass_id AS VARCHAR) DESC NULLS LAST, CAST(prt_chip_id AS VARCHAR) DESC NULLS LAST, CAST(prt_part_no AS VARCHAR) DESC NULLS LAST, CAST(prt_final_grade AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cell_production_area AS VARCHAR) DESC NULLS LAST, CAST(feol_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_wh_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(beol_start_date AS VARCHAR) DESC NULLS LAST, CAST(beol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_site_id AS VARCHAR) DESC NULLS LAST, CAST(beol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(beol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(beol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(beol_product_code AS VARCHAR) DESC NULLS LAST, CAST(beol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(beol_model_no AS VARCHAR) DESC NULLS LAST, CAST(beol_part_no AS VARCHAR) DESC NULLS LAST, CAST(beol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_final_grade AS VARCHAR) DESC NULLS LAST, CAST(cell_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_source_fab_code AS VARCHAR) DESC NULLS LAST) AS rn
    FROM beol_moves WHERE event_dtm IS NOT NULL) WHERE rn = 1),
k AS (SELECT tft_chip_id_rrn FROM ra UNION SELECT tft_chip_id_rrn FROM rf UNION SELECT tft_chip_id_rrn FROM rb),
route AS (SELECT k.tft_chip_id_rrn, ra.array_fab_code, rf.feol_fab_code, rb.beol_fab_code FROM k
  LEFT JOIN ra USING (tft_chip_id_rrn) LEFT JOIN rf USING (tft_chip_id_rrn) LEFT JOIN rb USING (tft_chip_id_rrn)),
a AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM array_moves WHERE event_dtm IS NOT NULL
  ) WHERE rn = 1),
f AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(mapping_tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_1st_grade AS VARCHAR) DESC NULLS LAST, CAST(array_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_1st_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_final_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(feol_start_date AS VARCHAR) DESC NULLS LAST, CAST(feol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_site_id AS VARCHAR) DESC NULLS LAST, CAST(feol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(feol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(feol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(feol_product_code AS VARCHAR) DESC NULLS LAST, CAST(feol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(feol_model_no AS VARCHAR) DESC NULLS LAST, CAST(feol_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(prt_fab_code AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(prt_wo_id AS VARCHAR) DESC NULLS LAST, CAST(prt_product_code AS VARCHAR) DESC NULLS LAST, CAST(prt_model_no AS VARCHAR) DESC NULLS LAST, CAST(prt_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(prt_lot_id AS VARCHAR) DESC NULLS LAST, CAST(prt_glass_id AS VARCHAR) DESC NULLS LAST, CAST(prt_chip_id AS VARCHAR) DESC NULLS LAST, CAST(prt_part_no AS VARCHAR) DESC NULLS LAST, CAST(prt_final_grade AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cell_production_area AS VARCHAR) DESC NULLS LAST, CAST(cell_process_type AS VARCHAR) DESC NULLS LAST, CAST(cf_fab_code AS VARCHAR) DESC NULLS LAST, CAST(cf_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cf_site_id AS VARCHAR) DESC NULLS LAST, CAST(cf_lot_id AS VARCHAR) DESC NULLS LAST, CAST(cf_glass_id AS VARCHAR) DESC NULLS LAST, CAST(cf_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(cf_chip_id AS VARCHAR) DESC NULLS LAST, CAST(cf_wo_id AS VARCHAR) DESC NULLS LAST, CAST(cf_product_code AS VARCHAR) DESC NULLS LAST, CAST(cf_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(cf_model_no AS VARCHAR) DESC NULLS LAST, CAST(cf_part_no AS VARCHAR) DESC NULLS LAST, CAST(cf_final_grade AS VARCHAR) DESC NULLS LAST, CAST(cf_shipping_flag AS VARCHAR) DESC NULLS LAST) AS rn
    FROM feol_moves WHERE event_dtm IS NOT NULL
  ) WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(mapping_tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_1st_grade AS VARCHAR) DESC NULLS LAST, CAST(array_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_1st_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_final_test_time AS VARCHAR) DESC NULLS LAST, CAST(array_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(feol_start_date AS VARCHAR) DESC NULLS LAST, CAST(feol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_site_id AS VARCHAR) DESC NULLS LAST, CAST(feol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(feol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(feol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(feol_product_code AS VARCHAR) DESC NULLS LAST, CAST(feol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(feol_model_no AS VARCHAR) DESC NULLS LAST, CAST(feol_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(prt_fab_code AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(prt_wo_id AS VARCHAR) DESC NULLS LAST, CAST(prt_product_code AS VARCHAR) DESC NULLS LAST, CAST(prt_model_no AS VARCHAR) DESC NULLS LAST, CAST(prt_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(prt_lot_id AS VARCHAR) DESC NULLS LAST, CAST(prt_glass_id AS VARCHAR) DESC NULLS LAST, CAST(prt_chip_id AS VARCHAR) DESC NULLS LAST, CAST(prt_part_no AS VARCHAR) DESC NULLS LAST, CAST(prt_final_grade AS VARCHAR) DESC NULLS LAST, CAST(prt_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(cell_production_area AS VARCHAR) DESC NULLS LAST, CAST(feol_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(feol_update_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_wh_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(feol_wh_shipping_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_fab_code AS VARCHAR) DESC NULLS LAST, CAST(beol_start_date AS VARCHAR) DESC NULLS LAST, CAST(beol_receive_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(beol_site_id AS VARCHAR) DESC NULLS LAST, CAST(beol_chip_type AS VARCHAR) DESC NULLS LAST, CAST(beol_wo_id AS VARCHAR) DESC NULLS LAST, CAST(beol_batch_id AS VARCHAR) DESC NULLS LAST, CAST(beol_product_code AS VARCHAR) DESC NULLS LAST, CAST(beol_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(beol_model_no AS VARCHAR) DESC NULLS LAST, CAST(beol_part_no AS VARCHAR) DESC NULLS LAST, CAST(beol_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(cell_final_grade AS VARCHAR) DESC NULLS LAST, CAST(cell_input_part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_source_fab_code AS VARCHAR) DESC NULLS LAST) AS rn
    FROM beol_moves WHERE event_dtm IS NOT NULL
  ) WHERE rn = 1)
SELECT r.tft_chip_id_rrn, r.array_fab_code, r.feol_fab_code, r.beol_fab_code, a.array_lot_id,
  f.tft_chip_id_rrn AS feol_chip_id_rrn, f.feol_site_id, b.tft_chip_id_rrn AS beol_chip_id_rrn, b.beol_site_id
FROM route r
LEFT JOIN a ON a.tft_chip_id_rrn = r.tft_chip_id_rrn AND a.array_fab_code = r.array_fab_code
LEFT JOIN f ON f.mapping_tft_chip_id_rrn = r.tft_chip_id_rrn AND f.feol_fab_code = r.feol_fab_code
LEFT JOIN b ON b.mapping_tft_chip_id_rrn = r.tft_chip_id_rrn AND b.beol_fab_code = r.beol_fab_code
