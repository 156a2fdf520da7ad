-- Material key parts with NULL replaced by '-'.
SELECT site_id, coalesce(tft_chip_id, '-') AS tft_chip_id, coalesce(material_type, '-') AS material_type,
  coalesce(material_lot_id, '-') AS material_lot_id
FROM material_feed
