"""Panel identifiers as native column expressions.

Sites write chip IDs in many formats.  Two derived identifiers make them
joinable: the numeric chip key (a base-36 fold of a normalised ID string) and
the 12-character unified ID.  Both are built from Spark built-ins only
(``substring``, ``instr``, decimal arithmetic, ``when``), so they run inside
whole-stage code generation with no Python worker.

Fold ``F(x)``: base 36 with 0-9A-Z = 0..35 and '-' = 36.  In the default
``wrap`` mode each term ``digit * 36^k`` is capped at 2^63-1 and the sum wraps
to a signed 64-bit value; ``exact`` neither caps nor wraps.  The powers of 36
are exact decimal literals generated from the rule, never ``pow`` (a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.text import strip

# Digit alphabet of the fold: 0-9 then A-Z (values 0..35), '-' is 36.
FOLD_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ-"
# Base-34 alphabet of the position codes: 0-9 then A-Z without I and O.
B34_ALPHABET = "0123456789ABCDEFGHJKLMNPQRSTUVWXYZ"

MAX_FOLD = 16  # longest string any rule folds
INT64_MAX = 2**63 - 1
TWO_63 = 2**63
TWO_64 = 2**64

VALID_FOLD = r"^[0-9A-Z-]+$"
DIGITS = r"^[0-9]+$"


def _dec(n: int, precision: int = 38) -> Column:
    return F.expr(f"CAST({n} AS DECIMAL({precision},0))")


def fold(x: Column, mode: str = "wrap") -> Column:
    """``F(x)`` as decimal(38,0); NULL for a NULL string.  Characters must be pre-checked.

    One ``aggregate`` over the character positions keeps the generated code
    small however many fold sites a plan has.
    """
    n = F.length(x)
    powers = F.array(*[_dec(36**k, 32) for k in range(MAX_FOLD + 1)])

    def add(acc: Column, i: Column) -> Column:
        digit = (F.instr(F.lit(FOLD_ALPHABET), F.substring(x, i, 1)) - 1).cast("decimal(2,0)")
        term = digit * F.element_at(powers, n - i + 1)
        if mode == "wrap":
            term = F.least(term, _dec(INT64_MAX))
        return (acc + term).cast("decimal(38,0)")

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), _dec(0), add)
    if mode == "wrap":
        total = F.pmod(total + _dec(TWO_63), _dec(TWO_64)) - _dec(TWO_63)
    return F.when(x.isNotNull() & (n > 0) & (n <= MAX_FOLD), total.cast("decimal(38,0)"))


def _int(c: Column, a: int, b: int) -> Column:
    """``n(a..b)``: the 1-based inclusive slice as an integer, NULL unless all digits."""
    s = F.substring(c, a, b - a + 1)
    return F.when(s.rlike(DIGITS), s.cast("bigint"))


def _signed_int(c: Column, a: int, b: int) -> Column:
    """Like ``_int`` but a leading '-' reads as a negative number."""
    s = F.substring(c, a, b - a + 1)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.cast("bigint"))


def b34(n: Column, k: int, floor_negative_lead: bool = False) -> Column:
    """``Bk(n)``: the last ``k`` base-34 digits of ``n``, most significant first."""
    digits = []
    for j in range(k - 1, -1, -1):
        q = F.floor(n / F.lit(34**j))
        if floor_negative_lead and j == k - 1:
            q = F.greatest(q, F.lit(0))
        d = F.pmod(q, F.lit(34))
        digits.append(F.substring(F.lit(B34_ALPHABET), (d + 1).cast("int"), 1))
    return F.concat(*digits)


def z34(n: Column) -> Column:
    """``Z(n)``: one base-34 digit, or '0' when ``n`` is outside 0..33."""
    return F.when((n >= 0) & (n <= 33), F.substring(F.lit(B34_ALPHABET), (n + 1).cast("int"), 1)).otherwise(
        F.lit("0")
    )


def _sub(c: Column, a: int, b: int) -> Column:
    return F.substring(c, a, b - a + 1)


def key_source(lot: Column, chip: Column) -> Column:
    """The string the key rule folds for a chip of each length (NULL when no rule fits).

    Length 15 folds two parts; they are joined by '|' here.
    """
    lot3 = F.substring(lot, 1, 3)
    n = F.length(chip)
    p16 = F.concat(lot3, _sub(chip, 1, 6), b34(_int(chip, 7, 10), 3), b34(_int(chip, 12, 13), 1), _sub(chip, 14, 16))
    p17 = F.concat(
        lot3,
        _sub(chip, 1, 6),
        b34(_int(chip, 7, 10), 3),
        b34(_int(chip, 12, 13), 1),
        b34(_int(chip, 14, 15), 1),
        _sub(chip, 16, 17),
    )
    return (
        F.when(n.isin(7, 9, 13), F.concat(lot3, chip))
        .when(n == 10, F.concat(chip, F.lit("ZY")))
        .when((n == 11) & ~chip.startswith("S"), F.concat(chip, F.lit("V")))
        .when(n == 12, chip)
        .when(n == 15, F.concat(_sub(chip, 1, 3), F.lit("|"), _sub(chip, 4, 15)))
        .when(n == 16, p16)
        .when(n == 17, p17)
    )


def _lot_ok(lot: Column) -> Column:
    return lot.isNotNull() & (F.length(lot) >= 6)


def key_reason(lot_id: Column, chip_id: Column) -> Column:
    """Why a chip key cannot be derived (first failing check), for rows whose key is NULL."""
    lot, chip = strip(lot_id), strip(chip_id)
    n = F.length(chip)
    folds_lot = n.isin(7, 9, 13, 16, 17)
    bad = ~chip.rlike(VALID_FOLD) | (folds_lot & ~F.substring(lot, 1, 3).rlike(VALID_FOLD))
    return (
        F.when(lot.isNull() | (F.length(lot) == 0), F.lit("lot blank"))
        .when(F.length(lot) < 6, F.lit("lot short"))
        .when(chip.isNull() | (F.length(chip) == 0), F.lit("chip blank"))
        .when(bad, F.lit("bad character"))
        .otherwise(F.lit("unsupported form"))
    )


def unified_id(lot_id: Column, chip_id: Column) -> Column:
    """The 12-character unified chip ID of a lot and chip ID; '' when invalid.

    Each site format maps to 12 characters: short IDs are prefixed with the
    lot or padded, long IDs compress their numeric position fields into
    base-34 digits.  A non-numeric position field gives ''.
    """
    lot, c = strip(lot_id), strip(chip_id)
    n = F.length(c)

    def ch(i: int) -> Column:
        return F.substring(c, i, 1)

    def letter(x: Column) -> Column:
        return x.rlike("^[A-Z]$")

    n7_10, n8_10, n12_13, n14_15, n15 = (
        _signed_int(c, 7, 10),
        _signed_int(c, 8, 10),
        _signed_int(c, 12, 13),
        _signed_int(c, 14, 15),
        _signed_int(c, 15, 15),
    )
    out = (
        F.when((n == 7) & (F.substring(lot, 5, 1) == "H"), F.concat(_sub(lot, 1, 2), F.substring(lot, 4, 1), c, F.lit("ZZ")))
        .when(n == 7, F.concat(_sub(lot, 1, 3), c, F.lit("ZZ")))
        .when(n == 9, F.concat(_sub(lot, 1, 3), c))
        .when(n == 10, F.concat(c, F.lit("ZY")))
        .when((n == 11) & c.startswith("S"), F.concat(c, F.lit("X")))
        .when(n == 11, F.concat(c, F.lit("V")))
        .when(n == 12, c)
        .when((n == 15) & (F.instr(F.lit("HGAN5"), ch(5)) > 0), F.concat(_sub(c, 1, 9), b34(n12_13, 1), _sub(c, 14, 15)))
        .when(
            (n == 15) & (F.instr(F.lit("BGC"), ch(6)) > 0),
            F.concat(_sub(c, 1, 7), b34(n8_10, 2, True), b34(n12_13, 1), _sub(c, 14, 15)),
        )
        .when(
            (n == 15) & ~letter(ch(6)),
            F.concat(_sub(c, 1, 6), b34(n7_10, 3, True), b34(n12_13, 1), _sub(c, 14, 15)),
        )
        .when(
            (n == 16) & (ch(6) == "B"),
            F.concat(_sub(c, 1, 5), F.lit("W"), ch(7), b34(n8_10, 2, True), b34(n12_13, 1), b34(n14_15, 1), ch(16)),
        )
        .when(
            (n == 16) & (ch(12) == "-") & (ch(1) != "H"),
            F.concat(_sub(c, 1, 6), b34(n7_10, 3, True), z34(n12_13), _sub(c, 15, 16)),
        )
        .when((n == 16) & (ch(1) == "H"), F.concat(_sub(c, 1, 6), b34(n7_10, 2, True), z34(n12_13), _sub(c, 14, 16)))
        .when(
            (n == 17) & (ch(6) == "B"),
            F.concat(_sub(c, 1, 5), F.lit("W"), ch(7), b34(n8_10, 2, True), b34(n12_13, 1), _sub(c, 16, 17)),
        )
        .when(
            n == 17,
            F.concat(_sub(c, 1, 6), b34(F.floor(n8_10 / 34), 2, True), b34(n12_13, 1), b34(n15, 1), _sub(c, 16, 17)),
        )
    )
    ok = _lot_ok(lot) & (F.length(c) > 0) & c.rlike(VALID_FOLD)
    return F.when(ok & out.isNotNull(), out).otherwise(F.lit(""))


def relabel(labels: Column) -> Column:
    """One-based position labels to zero-based: each base-34 symbol moves one down.

    '0' and every character outside the base-34 alphabet are dropped.
    """
    kept = F.regexp_replace(labels, "[^0-9A-HJ-NP-Z]", "")
    # '1'..'Z' map to '0'..'Y'; '0' comes last with no counterpart, so it is deleted.
    return F.translate(kept, B34_ALPHABET[1:] + "0", B34_ALPHABET[:-1])


def add_chip_key(
    df: DataFrame, lot_col: str, chip_col: str, out: str = "tft_chip_id_rrn", mode: str = "wrap"
) -> DataFrame:
    """Add the chip key of (lot, chip) as ``out``.

    The stripped inputs and the folded string are staged as columns first, so
    each is computed once per row and the generated code stays small.
    """
    staged = df.withColumns({"_id_lot": strip(F.col(lot_col)), "_id_chip": strip(F.col(chip_col))})
    staged = staged.withColumn("_id_src", key_source(F.col("_id_lot"), F.col("_id_chip")))
    lot, chip, src = F.col("_id_lot"), F.col("_id_chip"), F.col("_id_src")
    # A chip of length 15 folds in two parts joined by one bar; any other bar comes from the data.
    plain = F.replace(src, F.lit("|"), F.lit(""))
    bars = F.when(F.length(chip) == 15, 1).otherwise(0)
    ok = _lot_ok(lot) & (F.length(chip) > 0) & plain.rlike(VALID_FOLD) & (F.length(src) - F.length(plain) == bars)
    joined = F.concat(fold(_sub(chip, 1, 3), mode).cast("string"), fold(_sub(chip, 4, 15), mode).cast("string"))
    value = F.when(F.length(chip) == 15, joined.cast("decimal(30,0)")).otherwise(fold(src, mode).cast("decimal(30,0)"))
    return staged.withColumn(out, F.when(ok & src.isNotNull(), value).cast("decimal(30,0)")).drop(
        "_id_lot", "_id_chip", "_id_src"
    )


def add_key_source(df: DataFrame, lot_col: str, chip_col: str, out: str = "key_source") -> DataFrame:
    """Add the string the key rule folds (length 15: the two parts joined by '|')."""
    return df.withColumn(out, key_source(strip(F.col(lot_col)), strip(F.col(chip_col))))


def add_unified_id(df: DataFrame, lot_col: str, chip_col: str, out: str = "unified_chip_id") -> DataFrame:
    """Add the 12-character unified chip ID of (lot, chip) as ``out`` ('' when invalid)."""
    staged = df.withColumns({"_id_lot": strip(F.col(lot_col)), "_id_chip": strip(F.col(chip_col))})
    return staged.withColumn(out, unified_id(F.col("_id_lot"), F.col("_id_chip"))).drop("_id_lot", "_id_chip")
