-- Distinct snapshot rows (stage trimmed) counted per stage, key, event time and stage name.
SELECT stage, tft_chip_id_rrn, event_dtm, current_stage, count(*) AS n FROM (
  SELECT DISTINCT 'ARRAY' AS stage, * REPLACE (trim(current_stage) AS current_stage) FROM array_moves) GROUP BY ALL
UNION ALL
SELECT stage, tft_chip_id_rrn, event_dtm, current_stage, count(*) FROM (
  SELECT DISTINCT 'FEOL' AS stage, * REPLACE (trim(current_stage) AS current_stage) FROM feol_moves) GROUP BY ALL
UNION ALL
SELECT stage, tft_chip_id_rrn, event_dtm, current_stage, count(*) FROM (
  SELECT DISTINCT 'BEOL' AS stage, * REPLACE (trim(current_stage) AS current_stage) FROM beol_moves) GROUP BY ALL
