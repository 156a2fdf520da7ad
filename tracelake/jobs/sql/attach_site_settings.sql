-- Each test row with the settings of its site and stage (smallest fab id when several match).
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id, process_stage ORDER BY fab_id) AS rn
                 FROM site_settings WHERE subject = 'test') WHERE rn = 1
)
SELECT t.site_id, trim(t.process_stage) AS process_stage, t.tft_chip_id, t.test_time, s.fab_id, s.op_id, s.test_ops
FROM test_feed t LEFT JOIN s ON s.site_id = t.site_id AND s.process_stage = trim(t.process_stage)
