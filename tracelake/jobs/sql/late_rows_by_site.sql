-- Rows, late rows (created over 24 hours after the event) and the largest delay per subject and site.
WITH r AS (
  SELECT 'defect' AS subject, site_id, epoch_us(create_dtm) - epoch_us(test_time) AS us FROM defect_feed
  UNION ALL SELECT 'test', site_id, epoch_us(create_dtm) - epoch_us(test_time) FROM test_feed
  UNION ALL SELECT 'qa', site_id, epoch_us(create_dtm) - epoch_us(test_time) FROM qa_feed
  UNION ALL SELECT 'fma', site_id, epoch_us(create_dtm) - epoch_us(fma_time) FROM fma_feed
  UNION ALL SELECT 'scrap', site_id, epoch_us(create_dtm) - epoch_us(event_dtm) FROM scrap_feed
)
SELECT subject, site_id, count(*) AS n_rows, count(*) FILTER (WHERE us > 86400000000) AS n_late,
  CAST(trunc(max(us) / 1000000) AS BIGINT) AS max_delay_s
FROM r GROUP BY subject, site_id
