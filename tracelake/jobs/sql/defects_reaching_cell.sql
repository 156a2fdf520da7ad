-- ARRAY defect rows of panels that the master places at a FEOL fab.
SELECT fab_code, site_id, tft_chip_id_rrn, test_type, test_time, defect_code, grade, update_dtm
FROM defect_feed d
WHERE trim(process_stage) = 'ARRAY'
  AND EXISTS (SELECT 1 FROM panel_master m WHERE m.tft_chip_id_rrn = d.tft_chip_id_rrn AND m.feol_fab_code IS NOT NULL)
