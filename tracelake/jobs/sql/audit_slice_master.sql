-- Master rows updated in the fifteen-minute audit slice a day before 2026-02-25 10:07:30.
SELECT tft_chip_id_rrn, current_stage, update_dtm FROM panel_master
WHERE update_dtm >= TIMESTAMP '2026-02-24 10:00:00' AND update_dtm < TIMESTAMP '2026-02-24 10:15:00'
