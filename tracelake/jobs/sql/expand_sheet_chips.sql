-- Sheet-level QA rows expanded to one row per chip by the first of the site's sheet rules that fits.
WITH rules AS (
  SELECT site_id, list_sort(list_distinct(list(r) FILTER (WHERE r IS NOT NULL))) AS rules
  FROM (SELECT site_id, unnest(coalesce(sheet_rules, [])) AS r FROM site_settings WHERE subject = 'qa'
        UNION ALL SELECT site_id, NULL FROM site_settings WHERE subject = 'qa')
  GROUP BY site_id
),
sheets AS (
  SELECT q.site_id, q.tft_sub_sheet_id, q.chip_labels,
    regexp_replace(q.tft_sub_sheet_id, '^\s+|\s+$', '', 'g') AS s, regexp_replace(q.array_lot_id, '^\s+|\s+$', '', 'g') AS lot,
    length(q.tft_sub_sheet_id) AS raw_len, r.rules
  FROM qa_feed q JOIN rules r ON r.site_id = q.site_id
  WHERE q.tft_sub_sheet_id IS NOT NULL AND q.chip_labels IS NOT NULL
),
ruled AS (
  SELECT *, list_filter(rules, lambda x: (x = 1 AND length(s) IN (6, 7, 11, 12, 15)) OR (x = 2 AND length(s) = 9)
        OR (x = 3 AND length(s) = 10) OR (x = 4 AND raw_len > 10) OR (x = 5 AND length(s) = 13))[1] AS rule
  FROM sheets
),
labelled AS (
  SELECT site_id, tft_sub_sheet_id, s, lot, rule, unnest(string_split(chip_labels, '-')) AS label,
    unnest(range(1, len(string_split(chip_labels, '-')) + 1)) AS label_pos
  FROM ruled WHERE rule IS NOT NULL
)
SELECT site_id, tft_sub_sheet_id, CAST(label_pos AS INTEGER) AS label_pos, label,
  CASE rule
    WHEN 1 THEN CASE WHEN length(label) = 1 THEN substr(s, 1, 6) || label
                     WHEN length(s) = 6 THEN s || label
                     WHEN length(s) = 7 THEN substr(lot, 1, 3) || substr(s, 1, 6) || label
                     ELSE substr(s, 1, 9) || label END
    WHEN 2 THEN CASE WHEN length(label) = 1 THEN substr(s, 4, 6) || label ELSE s || label END
    WHEN 3 THEN substr(s, 1, 9) || label
    WHEN 4 THEN substr(s, 1, 10) || 'T' || substr(s, 12, 2) || label
    WHEN 5 THEN replace(s, '-', 'A') || label
  END AS chip_id
FROM labelled WHERE rule <> 3 OR length(label) = 3
