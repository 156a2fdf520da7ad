-- Share of scrapped panels for each value of each factor but the two of material, whose rows need a derived chip key.
WITH tests AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn, test_type, test_time ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(test_time AS VARCHAR) DESC NULLS LAST, CAST(mfg_day AS VARCHAR) DESC NULLS LAST, CAST(test_type AS VARCHAR) DESC NULLS LAST, CAST(test_mode AS VARCHAR) DESC NULLS LAST, CAST(tool_id AS VARCHAR) DESC NULLS LAST, CAST(op_id AS VARCHAR) DESC NULLS LAST, CAST(grade AS VARCHAR) DESC NULLS LAST, CAST(defect_code AS VARCHAR) DESC NULLS LAST, CAST(note AS VARCHAR) DESC NULLS LAST, CAST(first_yield_flag AS VARCHAR) DESC NULLS LAST, CAST(final_yield_flag AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM test_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1
), scraps AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fab_code, process_stage, tft_chip_id_rrn ORDER BY update_dtm DESC, CAST(fab_code AS VARCHAR) DESC NULLS LAST, CAST(process_stage AS VARCHAR) DESC NULLS LAST, CAST(site_type AS VARCHAR) DESC NULLS LAST, CAST(site_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id_rrn AS VARCHAR) DESC NULLS LAST, CAST(array_lot_id AS VARCHAR) DESC NULLS LAST, CAST(tft_chip_id AS VARCHAR) DESC NULLS LAST, CAST(scrap_mfg_day AS VARCHAR) DESC NULLS LAST, CAST(event_dtm AS VARCHAR) DESC NULLS LAST, CAST(scrap_code AS VARCHAR) DESC NULLS LAST, CAST(scrap_desc AS VARCHAR) DESC NULLS LAST, CAST(wo_id AS VARCHAR) DESC NULLS LAST, CAST(part_no AS VARCHAR) DESC NULLS LAST, CAST(cell_grade AS VARCHAR) DESC NULLS LAST, CAST(module_final_grade AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag AS VARCHAR) DESC NULLS LAST, CAST(unscrap_flag_dtm AS VARCHAR) DESC NULLS LAST, CAST(create_dtm AS VARCHAR) DESC NULLS LAST, CAST(update_dtm AS VARCHAR) DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (trim(process_stage) AS process_stage) FROM scrap_feed WHERE update_dtm >= TIMESTAMP '2026-02-01 00:00:00' AND update_dtm < TIMESTAMP '2026-05-01 00:00:00')
  ) WHERE rn = 1
), lost AS (
    SELECT DISTINCT tft_chip_id_rrn FROM scraps WHERE unscrap_flag IS DISTINCT FROM 'Y'
), passed AS (
    SELECT 'tool' AS factor, tool_id AS value, tft_chip_id_rrn FROM tests
    UNION SELECT 'change_code', pcc_code, tft_chip_id_rrn FROM pcc_code_feed
    UNION SELECT 'array_lot', array_lot_id, tft_chip_id_rrn FROM panel_master
    UNION SELECT 'array_fab', CAST(CAST(array_fab_code AS INTEGER) AS VARCHAR), tft_chip_id_rrn FROM panel_master
    UNION SELECT 'feol_fab', CAST(CAST(feol_fab_code AS INTEGER) AS VARCHAR), tft_chip_id_rrn FROM panel_master
    UNION SELECT 'beol_fab', CAST(CAST(beol_fab_code AS INTEGER) AS VARCHAR), tft_chip_id_rrn FROM panel_master
), marked AS (
    SELECT passed.*, lost.tft_chip_id_rrn IS NOT NULL AS scrapped FROM passed LEFT JOIN lost USING (tft_chip_id_rrn)
    WHERE tft_chip_id_rrn IS NOT NULL AND value NOT IN ('', '-')
), overall AS (
    SELECT factor, count(DISTINCT tft_chip_id_rrn) FILTER (scrapped) / count(DISTINCT tft_chip_id_rrn) AS share FROM marked GROUP BY ALL
)
SELECT factor, value, count(*) AS n_panels, count(*) FILTER (scrapped) AS n_scrapped,
    count(*) FILTER (scrapped) / count(*) AS scrap_share, count(*) FILTER (scrapped) / count(*) / nullif(any_value(share), 0) AS lift
FROM marked JOIN overall USING (factor) GROUP BY ALL
