-- Fact rows per subject whose chip key is NULL or unknown to the master and the stage tables.
WITH known AS (
  SELECT tft_chip_id_rrn FROM panel_master UNION SELECT tft_chip_id_rrn FROM array_moves
  UNION SELECT tft_chip_id_rrn FROM feol_moves UNION SELECT tft_chip_id_rrn FROM beol_moves
),
f AS (
  SELECT 'defect' AS subject, tft_chip_id_rrn AS k FROM defect_feed
  UNION ALL SELECT 'test', tft_chip_id_rrn FROM test_feed
  UNION ALL SELECT 'qa', tft_chip_id_rrn FROM qa_feed
  UNION ALL SELECT 'fma', tft_chip_id_rrn FROM fma_feed
  UNION ALL SELECT 'scrap', tft_chip_id_rrn FROM scrap_feed
),
o AS (SELECT * FROM f WHERE k IS NULL OR k NOT IN (SELECT tft_chip_id_rrn FROM known WHERE tft_chip_id_rrn IS NOT NULL))
SELECT s.subject, count(o.subject) AS n_rows, count(o.subject) FILTER (WHERE o.k IS NULL) AS n_null, count(DISTINCT o.k) AS n_keys
FROM (VALUES ('defect'), ('test'), ('qa'), ('fma'), ('scrap')) s(subject) LEFT JOIN o ON o.subject = s.subject
GROUP BY s.subject
