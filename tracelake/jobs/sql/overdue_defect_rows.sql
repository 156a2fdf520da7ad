-- Site rows without an equal central row loaded within an hour of their update time.
SELECT trim(process_stage) AS process_stage, fab_code, tft_chip_id, array_lot_id, test_time, defect_code, test_signal_no, test_gate_no, update_dtm
FROM defect_feed f
WHERE update_dtm IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM defect_legacy c
    WHERE trim(c.process_stage) = trim(f.process_stage) AND c.fab_code = f.fab_code AND c.tft_chip_id = f.tft_chip_id
        AND c.array_lot_id = f.array_lot_id AND c.test_time = f.test_time AND c.defect_code = f.defect_code
        AND c.test_signal_no = f.test_signal_no AND c.test_gate_no = f.test_gate_no
        AND c.legacy_loaded_at BETWEEN f.update_dtm AND f.update_dtm + INTERVAL 1 HOUR
)
