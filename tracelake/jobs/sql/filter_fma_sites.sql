-- Failure-analysis rows of allowed, not denied fabs with chip key and FMA time set.
SELECT fab_code, site_id, tft_chip_id_rrn, fma_time, fma_grade FROM fma_feed
WHERE fab_code IN (730100, 730360, 730500, 730560, 730600, 750900) AND fab_code NOT IN (730560)
  AND tft_chip_id_rrn IS NOT NULL AND fma_time IS NOT NULL
