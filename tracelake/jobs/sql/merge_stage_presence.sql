-- Stage flags of every panel in the batch; stored panels outside the batch keep their flags.
WITH batch AS (
  SELECT tft_chip_id_rrn, max(CASE WHEN st = 'ARRAY' THEN 'Y' ELSE 'N' END) AS a,
    max(CASE WHEN st = 'FEOL' THEN 'Y' ELSE 'N' END) AS f, max(CASE WHEN st = 'BEOL' THEN 'Y' ELSE 'N' END) AS b
  FROM (SELECT tft_chip_id_rrn, 'ARRAY' AS st FROM array_moves UNION ALL SELECT tft_chip_id_rrn, 'FEOL' FROM feol_moves
        UNION ALL SELECT tft_chip_id_rrn, 'BEOL' FROM beol_moves) WHERE tft_chip_id_rrn IS NOT NULL
  GROUP BY tft_chip_id_rrn
)
SELECT coalesce(b.tft_chip_id_rrn, m.tft_chip_id_rrn) AS tft_chip_id_rrn,
  CASE WHEN b.tft_chip_id_rrn IS NULL THEN m.array_update_flag ELSE b.a END AS array_update_flag,
  CASE WHEN b.tft_chip_id_rrn IS NULL THEN m.feol_update_flag ELSE b.f END AS feol_update_flag,
  CASE WHEN b.tft_chip_id_rrn IS NULL THEN m.beol_update_flag ELSE b.b END AS beol_update_flag
FROM panel_master m FULL OUTER JOIN batch b ON m.tft_chip_id_rrn = b.tft_chip_id_rrn
