-- Rows per overlapping stage-and-fab segment of the defect audit.
WITH d AS (SELECT trim(process_stage) AS st, fab_code FROM defect_feed),
tags AS (
  SELECT 'ARRAY' AS segment FROM d WHERE st = 'ARRAY'
  UNION ALL SELECT 'CELL' FROM d WHERE st IN ('FEOL', 'BEOL', 'CELL')
  UNION ALL SELECT 'BEOL_K' FROM d WHERE st = 'BEOL' AND fab_code IN (730100, 730360)
  UNION ALL SELECT 'MODULE' FROM d WHERE st = 'MODULE'
  UNION ALL SELECT 'OTHER' FROM d WHERE fab_code IS NULL OR st NOT IN ('ARRAY', 'FEOL', 'BEOL', 'CELL', 'MODULE')
)
SELECT segment, count(*) AS n FROM tags GROUP BY segment
