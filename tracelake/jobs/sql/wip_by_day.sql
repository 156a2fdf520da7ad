-- Unscrapped panels at each stage and fab at the end of each day, by their latest event so far.
WITH events AS (
    SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, CASE trim(current_stage) WHEN 'ARRAY' THEN array_fab_code WHEN 'FEOL' THEN feol_fab_code WHEN 'BEOL' THEN beol_fab_code WHEN 'MODULE' THEN module_fab_code END AS fab_code FROM panel_master
    UNION ALL
    SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, CASE trim(current_stage) WHEN 'ARRAY' THEN array_fab_code END AS fab_code FROM array_moves
    UNION ALL
    SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, CASE trim(current_stage) WHEN 'ARRAY' THEN array_fab_code WHEN 'FEOL' THEN feol_fab_code END AS fab_code FROM feol_moves
    UNION ALL
    SELECT tft_chip_id_rrn, event_dtm, trim(current_stage) AS stage, CASE trim(current_stage) WHEN 'ARRAY' THEN array_fab_code WHEN 'FEOL' THEN feol_fab_code WHEN 'BEOL' THEN beol_fab_code END AS fab_code FROM beol_moves
), scraps AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(scrap_mfg_day AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(scrap_code AS VARCHAR) DESC NULLS LAST, CAST(scrap_desc AS VARCHAR) DESC NULLS LAST, CAST(wo_id AS VARCHAR) DESC NULLS LAST, CAST(part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_grade AS VARCHAR) DESC NULLS LAST, CAST(module_final_grade AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM scrap_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1
), days AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY)
), latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY day, tft_chip_id_rrn
        ORDER BY event_dtm DESC, coalesce(list_position(['ARRAY', 'FEOL', 'BEOL', 'MODULE'], stage), 0) DESC, stage DESC NULLS LAST, fab_code DESC NULLS LAST
    ) AS rn
    FROM days JOIN events ON event_dtm < day + INTERVAL 1 DAY
)
SELECT day, stage, CAST(fab_code AS DECIMAL(6,0)) AS fab_code, count(*) AS n_panels
FROM latest
WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM scraps s
    WHERE s.tft_chip_id_rrn = latest.tft_chip_id_rrn AND s.event_dtm < latest.day + INTERVAL 1 DAY AND s.unscrap_flag IS DISTINCT FROM 'Y'
)
GROUP BY ALL
