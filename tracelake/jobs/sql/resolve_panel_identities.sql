-- Every chip key with the smallest key that mapping keys tie it to, and the size of its group.
WITH RECURSIVE mapped AS (
    SELECT tft_chip_id_rrn AS a, mapping_tft_chip_id_rrn AS b FROM feol_moves
    UNION SELECT tft_chip_id_rrn, mapping_tft_chip_id_rrn FROM beol_moves
    UNION SELECT tft_chip_id_rrn, mapping_tft_chip_id_rrn FROM panel_master
), links AS (
    SELECT a, b FROM mapped WHERE a IS NOT NULL AND b IS NOT NULL
    UNION SELECT b, a FROM mapped WHERE a IS NOT NULL AND b IS NOT NULL
), reached AS (
    SELECT k, k AS other FROM (SELECT a AS k FROM mapped UNION SELECT b FROM mapped) WHERE k IS NOT NULL
    UNION
    SELECT r.k, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT k AS tft_chip_id_rrn, min(other) AS panel_id, count(*) AS n_keys FROM reached GROUP BY k
