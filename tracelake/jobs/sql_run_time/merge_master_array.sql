-- ARRAY plan merge of the newest ARRAY rows into the stored master (every column but the run-time array_update_dtm).
WITH s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tft_chip_id_rrn ORDER BY event_dtm DESC, CAST(create_date AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(current_stage AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(tft_glass_id AS VARCHAR) DESC NULLS LAST, CAST(tft_sub_sheet_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(array_fab_code AS VARCHAR) DESC NULLS LAST, CAST(array_start_date AS VARCHAR) DESC NULLS LAST, CAST(array_comp_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_site_id AS VARCHAR) DESC NULLS LAST, CAST(array_chip_type AS VARCHAR) DESC NULLS LAST, CAST(array_wo_id AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(array_product_code AS VARCHAR) DESC NULLS LAST, CAST(array_abbr_no AS VARCHAR) DESC NULLS LAST, CAST(array_model_no AS VARCHAR) DESC NULLS LAST, CAST(array_part_no AS VARCHAR) DESC NULLS LAST, CAST(array_final_grade AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag AS VARCHAR) DESC NULLS LAST, CAST(array_scrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_shipping_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_terminate_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_recycle_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(array_input_cancel_flag_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM array_moves WHERE event_dtm IS NOT NULL) WHERE rn = 1)
SELECT coalesce(t.tft_chip_id_rrn, s.tft_chip_id_rrn) AS tft_chip_id_rrn,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN 'inserted' WHEN s.tft_chip_id_rrn IS NULL THEN 'kept' ELSE 'updated' END AS origin,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.tft_chip_id ELSE t.tft_chip_id END AS tft_chip_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.create_dtm ELSE t.create_dtm END AS create_dtm,
  trim(CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.current_stage WHEN s.tft_chip_id_rrn IS NULL THEN t.current_stage
       WHEN t.current_stage IS NULL OR s.event_dtm >= t.event_dtm THEN s.current_stage ELSE t.current_stage END) AS current_stage,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.event_dtm WHEN s.tft_chip_id_rrn IS NULL THEN t.event_dtm
       WHEN t.event_dtm IS NULL OR s.event_dtm >= t.event_dtm THEN s.event_dtm ELSE t.event_dtm END AS event_dtm,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.array_lot_id WHEN s.tft_chip_id_rrn IS NULL THEN t.array_lot_id ELSE coalesce(t.array_lot_id, s.array_lot_id) END AS array_lot_id,
  CASE WHEN s.tft_chip_id_rrn IS NULL THEN t.tft_glass_id ELSE s.tft_glass_id END AS tft_glass_id,
  CASE WHEN t.tft_chip_id_rrn IS NULL THEN s.tft_sub_sheet_id WHEN s.tft_chip_id_rrn IS NULL THEN t.tft_sub_sheet_id
       WHEN t.tft_sub_sheet_id IS NULL OR t.tft_sub_sheet_id = '-' THEN s.tft_sub_sheet_id ELSE t.tft_sub_sheet_id END AS tft_sub_sheet_id,
  CASE WHEN s.tft_chip_id_rrn IS NULL THEN t.array_final_grade ELSE s.array_final_grade END AS array_final_grade
FROM panel_master t FULL OUTER JOIN s ON t.tft_chip_id_rrn = s.tft_chip_id_rrn
