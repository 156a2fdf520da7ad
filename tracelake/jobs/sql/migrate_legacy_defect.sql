-- Every legacy defect row, key columns first, load time renamed.
SELECT fab_code, process_stage, tft_chip_id_rrn, test_type, test_time, defect_code, test_signal_no, test_gate_no, site_type, site_id, array_lot_id, tft_glass_id, tft_chip_id, defect_value, test_pox_x, test_pox_y, test_position, grade, repair_flag, repair_time, create_dtm, update_dtm, legacy_loaded_at AS loaded_at FROM defect_legacy
