"""Reconciling two versions of a table, row by row and column by column.

T is the expected side (the legacy or earlier copy), S the actual side.  A
diff pairs the sides with one join driven by T, flags every compared column
with a verdict in one ``select`` and summarises failing-column signatures
with one aggregation, so a whole audit is a single plan with one shuffle for
the pairing and one for the summary.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

OK, NG, NULL = "OK", "NG", "NULL"


def normalize(df: DataFrame, as_text: list[str] | tuple = ()) -> DataFrame:
    """Make two loads comparable.

    Columns in ``as_text`` (keys) become strings first.  Strings: NULL becomes
    '' and every '-' is removed.  Floating numbers are rounded half away from
    zero to integral decimal(38,0).  Timestamps are truncated to seconds.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in as_text:
            c = c.cast("string")
            dtype = StringType()
        else:
            dtype = f.dataType
        if isinstance(dtype, StringType):
            c = F.regexp_replace(F.coalesce(c, F.lit("")), "-", "")
        elif isinstance(dtype, (DoubleType, FloatType)):
            c = F.round(c, 0).cast("decimal(38,0)")
        elif isinstance(dtype, (TimestampNTZType, TimestampType)):
            c = F.date_trunc("second", c).cast(dtype)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def is_text_like(dtype) -> bool:
    """String, date, timestamp and exactly decimal(10,0) compare as values; other types as numbers."""
    if isinstance(dtype, (StringType, DateType, TimestampNTZType, TimestampType)):
        return True
    return isinstance(dtype, DecimalType) and dtype.precision == 10 and dtype.scale == 0


def verdict(t: Column, s: Column, dtype) -> Column:
    """The 'OK', 'NG' or 'NULL' verdict of one column of a pair (T expected, S actual).

    Text-like columns: both NULL gives 'NULL', one NULL or different values
    'NG'.  Timestamps compare truncated to seconds.  Numbers: both NULL is
    'OK'; only S NULL is 'NULL' when T is 0, else 'NG'; rounded values compare.
    """
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        t, s = F.date_trunc("second", t), F.date_trunc("second", s)
    if is_text_like(dtype):
        return (
            F.when(t.isNull() & s.isNull(), F.lit(NULL))
            .when(t.isNull() | s.isNull(), F.lit(NG))
            .when(t != s, F.lit(NG))
            .otherwise(F.lit(OK))
        )
    if isinstance(dtype, NumericType):
        t, s = F.round(t, 0), F.round(s, 0)
    return (
        F.when(t.isNull() & s.isNull(), F.lit(OK))
        .when(s.isNull(), F.when(t == 0, F.lit(NULL)).otherwise(F.lit(NG)))
        .when(t.isNull(), F.lit(NG))
        .when(t != s, F.lit(NG))
        .otherwise(F.lit(OK))
    )


def pair(
    expected: DataFrame,
    actual: DataFrame,
    key: list[str],
    null_safe: bool = True,
    how: str = "left",
) -> DataFrame:
    """Join T and S on ``key``; columns come back as ``t__<name>`` and ``s__<name>``.

    ``how='left'`` drives the pairing by T: unpaired T rows pair with NULLs
    and S-only rows are dropped.  ``s__present`` marks a paired row.
    """
    t = expected.select(*[F.col(c).alias(f"t__{c}") for c in expected.columns])
    s = actual.select(*[F.col(c).alias(f"s__{c}") for c in actual.columns], F.lit(True).alias("s__present"))
    cond = [(F.col(f"t__{k}").eqNullSafe(F.col(f"s__{k}")) if null_safe else F.col(f"t__{k}") == F.col(f"s__{k}")) for k in key]
    return t.join(s, functools.reduce(lambda a, b: a & b, cond), how)


def flag_columns(paired: DataFrame, columns: list[str], types: dict) -> dict[str, Column]:
    """Verdicts over a paired frame: the verdict column of each compared column."""
    return {c: verdict(F.col(f"t__{c}"), F.col(f"s__{c}"), types[c]) for c in columns}


def failing_list(verdicts: dict[str, Column]) -> Column:
    """The compared columns whose verdict is 'NG', in declared order."""
    return F.array_compact(F.array(*[F.when(v == NG, F.lit(c)) for c, v in verdicts.items()]))


def diff(
    expected: DataFrame,
    actual: DataFrame,
    key: list[str],
    columns: list[str],
    null_safe: bool = True,
) -> DataFrame:
    """Pairs with at least one failing column; T's columns plus ``failing``."""
    types = {f.name: f.dataType for f in expected.schema.fields}
    paired = pair(expected, actual, key, null_safe)
    failing = failing_list(flag_columns(paired, columns, types))
    out = paired.select(*[F.col(f"t__{c}").alias(c) for c in expected.columns], failing.alias("failing"))
    return out.where(F.size("failing") > 0)


def missing_rows(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Source rows with no target row equal on ``key``; a NULL key part never matches."""
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in key])
    cond = functools.reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_t_{k}") for k in key])
    # Rows with a NULL key part are missing by definition; they skip the anti join, where
    # many of them would hash into the same shuffle partition.
    any_null = functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    keyed = source.where(~any_null).join(t, cond, "left_anti")
    return keyed.unionByName(source.where(any_null))


def key_counts(df: DataFrame, key: list[str], name: str) -> DataFrame:
    """Rows per business key."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


def multiplicity_diff(expected: DataFrame, actual: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose row counts differ between the sides (0 when absent); NULL parts group."""
    e = key_counts(expected, key, "expected_rows")
    a = key_counts(actual, key, "actual_rows")
    joined = e.join(
        a.select(*[F.col(k).alias(f"_a_{k}") for k in key], "actual_rows"),
        functools.reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_a_{k}")) for k in key]),
        "full",
    )
    out = joined.select(
        *[F.coalesce(F.col(k), F.col(f"_a_{k}")).alias(k) for k in key],
        F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual_rows"),
    )
    return out.where(F.col("expected_rows") != F.col("actual_rows"))


def count_parity(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Total row counts of both sides in one row, and whether they are equal."""
    tagged = expected.select(F.lit(True).alias("_e")).unionByName(actual.select(F.lit(False).alias("_e")))
    counts = tagged.agg(
        F.count_if(F.col("_e")).alias("expected_rows"), F.count_if(~F.col("_e")).alias("actual_rows")
    )
    return counts.withColumn("equal", F.col("expected_rows") == F.col("actual_rows"))


def tag_segments(df: DataFrame, segments: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, segment) whose predicate holds; NULL counts as false."""
    tags = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(name)) for name, p in segments]))
    return df.withColumn("segment", F.explode(tags))


def profile_mismatches(
    paired: DataFrame, profiles: dict[str, list[str]], second_cols: set[str] | None = None
) -> DataFrame:
    """Explode each pair into its profiles, keeping those where any column differs.

    Columns compare null-safely (NULL equals NULL); timestamps in
    ``second_cols`` compare truncated to the second.
    """
    second_cols = second_cols or set()

    def side(prefix: str, c: str) -> Column:
        col = F.col(f"{prefix}__{c}")
        return F.date_trunc("second", col) if c in second_cols else col

    entries = []
    for name, cols in profiles.items():
        differs = functools.reduce(lambda a, b: a | b, [~side("t", c).eqNullSafe(side("s", c)) for c in cols])
        entries.append(F.struct(F.lit(name).alias("profile"), differs.alias("mismatch")))
    return paired.withColumn("_p", F.explode(F.array(*entries))).where("_p.mismatch").withColumn(
        "profile", F.col("_p.profile")
    ).drop("_p")


def pair_with_sentinel(
    new: DataFrame,
    legacy: DataFrame,
    key: list[str],
    sentinel_cols: list[str],
    legacy_cols: dict[str, str],
    sentinel: str = "-",
) -> DataFrame:
    """Left join driven by ``new``; in ``sentinel_cols`` a legacy sentinel also matches a new NULL.

    The match is one-directional: a legacy NULL never matches and a new
    sentinel matches only a legacy sentinel.  ``key`` parts stay equi-join
    keys (NULL never matches) and the sentinel parts are a residual
    condition, so the join remains a hash or sort-merge join.  ``legacy_cols``
    maps legacy columns to output names; ``matched`` marks a paired row.
    """
    lg = legacy.select(
        *[F.col(c).alias(f"_l_{c}") for c in key + sentinel_cols],
        *[F.col(c).alias(alias) for c, alias in legacy_cols.items()],
        F.lit(True).alias("_l_matched"),
    )
    cond = [F.col(c) == F.col(f"_l_{c}") for c in key]
    cond += [
        (F.col(c) == F.col(f"_l_{c}")) | ((F.col(f"_l_{c}") == sentinel) & F.col(c).isNull()) for c in sentinel_cols
    ]
    joined = new.join(lg, functools.reduce(lambda a, b: a & b, cond), "left")
    return joined.withColumn("matched", F.coalesce("_l_matched", F.lit(False))).drop(
        *[f"_l_{c}" for c in key + sentinel_cols], "_l_matched"
    )


def mismatch_counts(failing: DataFrame, by: list[str]) -> DataFrame:
    """Failing rows per group (fab, site, stage, ...); groups without failures do not appear."""
    return failing.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
