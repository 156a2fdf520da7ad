-- One-based position labels shifted to zero-based; '0' and symbols outside the alphabet dropped.
SELECT site_id, chip_labels,
  translate(regexp_replace(chip_labels, '[^0-9A-HJ-NP-Z]', '', 'g'),
            '123456789ABCDEFGHJKLMNPQRSTUVWXYZ0', '0123456789ABCDEFGHJKLMNPQRSTUVWXY') AS labels0
FROM qa_feed
