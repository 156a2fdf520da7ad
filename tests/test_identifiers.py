"""Chip keys, unified IDs, quarantine reasons, relabelling and sheet expansion."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tracelake.functions import ids

# Hand-worked vectors (lots and chips made up for the test): lot, chip, wrapped key, unified ID.
VECTORS = [
    ("AB1234", "C2D3E4F", "1046736404143935", "AB1C2D3E4FZZ"),
    ("AB12H4", "C2D3E4F", "1046736404143935", "AB2C2D3E4FZZ"),
    ("AB1234", "C2D3E4F5G", "1356570379770539956", "AB1C2D3E4F5G"),
    ("AB1234", "C2D3E4F5G6", "1588102612475316334", "C2D3E4F5G6ZY"),
    ("AB1234", "C2D3E4F5G6H", "1588102612475315683", "C2D3E4F5G6HV"),
    ("AB1234", "S2D3E4F5G6H", None, "S2D3E4F5G6HX"),
    ("AB1234", "C2D3E4F5G6H7", "1588102612475315659", "C2D3E4F5G6H7"),
    ("AB1234", "C2D3E4F5G6H7J", "311117989251960987", ""),
    ("XY9234", "D2D3E4F5G6H7J", "311117989251960987", ""),
    ("AB1234", "AB12HCDE40T1601", "13357326654600928612769", "AB12HCDE4G01"),
    ("AB1234", "AB123B4567T0801", "13357275340732321202561", "AB123B4GP801"),
    ("AB1234", "AB12341234T0801", "13357274621107490563457", "AB123412A801"),
    ("AB1234", "HB12341234T08012", "1451706799719601186", "HB12342A8012"),
    ("AB1234", "AB12341234T0809CD", "1451706799719613257", "AB12340689CD"),
    ("AB1", "C2D3E4F", None, ""),
    ("AB1234", "c2d3e4f", None, ""),
    ("  AB1234\t", " C2D3E4F ", "1046736404143935", "AB1C2D3E4FZZ"),
]

FOLD = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ-"
B34 = "0123456789ABCDEFGHJKLMNPQRSTUVWXYZ"


def py_fold(x, mode):
    total = 0
    for i, ch in enumerate(x):
        term = FOLD.index(ch) * 36 ** (len(x) - 1 - i)
        total += min(term, 2**63 - 1) if mode == "wrap" else term
    if mode == "wrap":
        total = (total + 2**63) % 2**64 - 2**63
    return total


def py_b(n, k):
    return "".join(B34[(n // 34**j) % 34] for j in range(k - 1, -1, -1))


def py_key(lot, chip, mode="wrap"):
    """Plain-Python statement of the key rules, for checking the Spark expressions."""
    lot = lot.strip() if lot is not None else None
    c = chip.strip() if chip is not None else None
    if not lot or len(lot) < 6 or not c:
        return None

    def n(a, b):
        s = c[a - 1 : b]
        return int(s) if re.fullmatch(r"[0-9]+", s) else None

    L = len(c)
    if L in (7, 9, 13):
        src = lot[:3] + c
    elif L == 10:
        src = c + "ZY"
    elif L == 11 and not c.startswith("S"):
        src = c + "V"
    elif L == 12:
        src = c
    elif L == 15:
        if not re.fullmatch(r"[0-9A-Z-]+", c):
            return None
        return int(str(py_fold(c[:3], mode)) + str(py_fold(c[3:15], mode)))
    elif L in (16, 17):
        a, b = n(7, 10), n(12, 13)
        if a is None or b is None:
            return None
        if L == 16:
            src = lot[:3] + c[:6] + py_b(a, 3) + py_b(b, 1) + c[13:16]
        else:
            d = n(14, 15)
            if d is None:
                return None
            src = lot[:3] + c[:6] + py_b(a, 3) + py_b(b, 1) + py_b(d, 1) + c[15:17]
    else:
        return None
    if not re.fullmatch(r"[0-9A-Z-]+", src):
        return None
    return py_fold(src, mode)


def py_unified(lot, chip):
    """Plain-Python statement of the unified-ID rules, for checking the Spark expressions."""
    lot = lot.strip() if lot is not None else None
    c = chip.strip() if chip is not None else None
    if not lot or len(lot) < 6 or not c or not re.fullmatch(r"[0-9A-Z-]+", c):
        return ""

    def n(a, b):
        s = c[a - 1 : b]
        return int(s) if re.fullmatch(r"-?[0-9]+", s) else None

    def b(v, k, floor_lead=True):
        if v is None:
            return None
        out = ""
        for j in range(k - 1, -1, -1):
            q = v // 34**j
            if floor_lead and j == k - 1:
                q = max(q, 0)
            out += B34[q % 34]
        return out

    def z(v):
        return B34[v] if v is not None and 0 <= v <= 33 else "0"

    def cat(*parts):
        return None if any(p is None for p in parts) else "".join(parts)

    L = len(c)
    if L == 7:
        out = lot[:2] + lot[3] + c + "ZZ" if lot[4] == "H" else lot[:3] + c + "ZZ"
    elif L == 9:
        out = lot[:3] + c
    elif L == 10:
        out = c + "ZY"
    elif L == 11:
        out = c + ("X" if c.startswith("S") else "V")
    elif L == 12:
        out = c
    elif L == 15 and c[4] in "HGAN5":
        out = cat(c[:9], b(n(12, 13), 1, False), c[13:15])
    elif L == 15 and c[5] in "BGC":
        out = cat(c[:7], b(n(8, 10), 2), b(n(12, 13), 1, False), c[13:15])
    elif L == 15 and not re.fullmatch("[A-Z]", c[5]):
        out = cat(c[:6], b(n(7, 10), 3), b(n(12, 13), 1, False), c[13:15])
    elif L == 16 and c[5] == "B":
        out = cat(c[:5], "W", c[6], b(n(8, 10), 2), b(n(12, 13), 1, False), b(n(14, 15), 1, False), c[15])
    elif L == 16 and c[11] == "-" and c[0] != "H":
        out = cat(c[:6], b(n(7, 10), 3), z(n(12, 13)), c[14:16])
    elif L == 16 and c[0] == "H":
        out = cat(c[:6], b(n(7, 10), 2), z(n(12, 13)), c[13:16])
    elif L == 17 and c[5] == "B":
        out = cat(c[:5], "W", c[6], b(n(8, 10), 2), b(n(12, 13), 1, False), c[15:17])
    elif L == 17:
        v = n(8, 10)
        out = cat(c[:6], b(None if v is None else v // 34, 2), b(n(12, 13), 1, False), b(n(15, 15), 1, False), c[15:17])
    else:
        out = None
    return out if out is not None else ""


@pytest.mark.parametrize("lot,chip,key,uid", VECTORS)
def test_vectors(spark, lot, chip, key, uid):
    df = spark.createDataFrame([(lot, chip)], "lot string, chip string")
    out = ids.add_unified_id(ids.add_chip_key(df, "lot", "chip", "k"), "lot", "chip", "u").first()
    assert (None if out.k is None else str(out.k)) == key
    assert out.u == uid
    assert py_key(lot, chip) == (None if key is None else int(key))
    assert py_unified(lot, chip) == uid


def test_exact_fold_separates_collisions(spark):
    df = spark.createDataFrame([("AB1234", "C2D3E4F5G6H7J"), ("XY9234", "D2D3E4F5G6H7J")], "lot string, chip string")
    keys = [r.k for r in ids.add_chip_key(df, "lot", "chip", "k", mode="exact").collect()]
    assert keys[0] != keys[1]
    assert [int(k) for k in keys] == [py_key("AB1234", "C2D3E4F5G6H7J", "exact"), py_key("XY9234", "D2D3E4F5G6H7J", "exact")]


@pytest.mark.parametrize(
    "lot,chip,reason",
    [
        (None, "C2D3E4F", "lot blank"),
        ("  ", "C2D3E4F", "lot blank"),
        ("AB1", "C2D3E4F", "lot short"),
        ("AB1234", " ", "chip blank"),
        ("AB1234", "C2D_E4F", "bad character"),
        ("A?1234", "C2D3E4F", "bad character"),
        ("AB1234", "C2D3E4F5", "unsupported form"),
    ],
)
def test_quarantine_reasons(spark, lot, chip, reason):
    df = spark.createDataFrame([(lot, chip)], "lot string, chip string")
    r = df.select(ids.key_reason(F.col("lot"), F.col("chip"))).first()[0]
    assert r == reason
    assert ids.add_chip_key(df, "lot", "chip").first().tft_chip_id_rrn is None


def py_reason(lot, chip):
    """Plain-Python statement of the first failing reason, for rows without a key."""
    lot = lot.strip() if lot is not None else None
    c = chip.strip() if chip is not None else None
    if not lot:
        return "lot blank"
    if len(lot) < 6:
        return "lot short"
    if not c:
        return "chip blank"
    folds_lot = len(c) in (7, 9, 13, 16, 17)
    if not re.fullmatch(r"[0-9A-Z-]+", c) or (folds_lot and not re.fullmatch(r"[0-9A-Z-]+", lot[:3])):
        return "bad character"
    return "unsupported form"


def test_relabel(spark):
    df = spark.createDataFrame([("1AJ",), ("0IO2",), (None,), ("a-1",)], "l string")
    assert [r[0] for r in df.select(ids.relabel(F.col("l"))).collect()] == ["09H", "1", None, "0"]


# Sheet expansion: one site per class of rules; sites, lot and sheets are made up for the test.
SHEETS = [
    ("SITE_A", [1, 5], "ABCDEFGHJ-K12", "01", ["ABCDEFGHJAK1201"], [1]),
    ("SITE_B", [1, 4], "ABCDEFG", "A-01", ["ABCDEFA", "AB1ABCDEF01"], [1, 2]),
    ("SITE_C", [1, 2], "ABCDEFGHJ", "A-001", ["DEFGHJA", "ABCDEFGHJ001"], [1, 2]),
    ("SITE_D", [1, 2, 4], "ABCDEFGHJKLM", "01", ["ABCDEFGHJ01"], [1]),
    ("SITE_E", [1, 2, 3], "ABCDEFGHJK", "A-001", ["ABCDEFGHJ001"], [2]),
    ("SITE_F", [4], "ABCDEFGHJK-12", "01", ["ABCDEFGHJKT1201"], [1]),
]
