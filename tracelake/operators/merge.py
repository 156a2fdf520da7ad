"""Upsert and per-column merge policies.

``upsert`` is a full outer join of the stored table (t) and the incoming rows
(s) with presence markers, followed by one ``select``: matched keys apply the
update plan, new keys the insert plan, other stored rows stay.  Policies are
functions of two column accessors, ``S(name)`` and ``T(name)``, and every one
of them reads the row as it was before the merge.  Any comparison with NULL
falls to the "else" branch, as in SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Accessor = Callable[[str], Column]
Policy = Callable[[Accessor, Accessor], Column]

ORIGIN = "_origin"


def take_source(col: str) -> Policy:
    """The incoming value, even when NULL."""
    return lambda S, T: S(col)


def keep_target(col: str) -> Policy:
    """The stored value (a column the plan does not touch, or insert-only)."""
    return lambda S, T: T(col)


def fill_once(col: str) -> Policy:
    """The incoming value only where nothing is stored."""
    return lambda S, T: F.coalesce(T(col), S(col))


def fill_placeholder(col: str, placeholder: str = "-") -> Policy:
    """The incoming value where the stored one is NULL or a placeholder."""
    return lambda S, T: F.when(T(col).isNull() | (T(col) == placeholder), S(col)).otherwise(T(col))


def guard_null(col: str, ev: str = "event_dtm") -> Policy:
    """Keep the stored value only if the incoming one is NULL and not older.

    An older event overwrites, even with NULL.
    """
    return lambda S, T: F.when(S(col).isNull() & (S(ev) >= T(ev)), T(col)).otherwise(S(col))


def newest(col: str, ev: str = "event_dtm", strict: bool = False) -> Policy:
    """The incoming value if nothing is stored or its event is newer (or equal)."""

    def pick(S: Accessor, T: Accessor) -> Column:
        newer = S(ev) > T(ev) if strict else S(ev) >= T(ev)
        return F.when(T(col).isNull() | newer, S(col)).otherwise(T(col))

    return pick


def own_clock(flag: str, dtm: str) -> dict[str, Policy]:
    """A flag and its own time move together when the incoming time is later."""

    def moved(S: Accessor, T: Accessor) -> Column:
        return (S(dtm) > T(dtm)) | (S(dtm).isNotNull() & T(dtm).isNull())

    return {
        flag: lambda S, T: F.when(moved(S, T), S(flag)).otherwise(T(flag)),
        dtm: lambda S, T: F.when(moved(S, T), S(dtm)).otherwise(T(dtm)),
    }


def carry_previous(col: str, other: str, ev: str = "event_dtm") -> Policy:
    """Store the old ``t.other`` if it is set and the event is not older, else keep t."""
    return lambda S, T: F.when(T(other).isNotNull() & (S(ev) >= T(ev)), T(other)).otherwise(T(col))


def grade_move(cell_grade: Column, module_grade: Column) -> Column:
    """DOWN from a Z/P cell grade to an N/V/U/S module grade, UP the reverse.

    First letters only, case-sensitive; NULL if either grade is NULL.  An
    empty grade is inside every class (``instr(x, '')`` is 1).
    """
    c = F.substring(cell_grade, 1, 1)
    m = F.substring(module_grade, 1, 1)
    good, bad = F.lit("ZP"), F.lit("NVUS")
    return (
        F.when(cell_grade.isNull() | module_grade.isNull(), F.lit(None).cast("string"))
        .when((F.instr(good, c) > 0) & (F.instr(bad, m) > 0), F.lit("DOWN"))
        .when((F.instr(bad, c) > 0) & (F.instr(good, m) > 0), F.lit("UP"))
        .otherwise(F.lit("NONE"))
    )


def grade_change(cell: str = "cell_final_grade", module: str = "module_final_grade") -> Policy:
    """The grade move as a policy: computed from the stored grades, so it lags one merge."""
    return lambda S, T: grade_move(T(cell), T(module))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    update: dict[str, Policy] | None = None,
    insert: dict[str, Policy] | None = None,
    null_safe: bool = True,
    default_update: str = "source",
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``; returns the merged table.

    Matched keys apply ``update`` (columns it does not list take the incoming
    value when ``default_update='source'``, else keep the stored one). New keys
    apply ``insert`` (default: the incoming value, NULL where the source lacks
    the column).  Stored rows without incoming rows are unchanged.  The result
    has the target's columns plus ``_origin``: 'matched', 'inserted' or 'kept'.

    ``source`` must hold one row per key; with ``null_safe`` NULL key parts
    match each other, so a reload of the same rows finds them again.  The
    null-safe condition stays an equi-join (Spark splits it into coalesced key
    and null-flag pairs), so it runs as a shuffled hash or sort-merge join.
    """
    update = update or {}
    insert = insert or {}
    cols = target.columns
    src_cols = set(source.columns)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("s__present"))
    cond = [
        (t[f"t__{k}"].eqNullSafe(s[f"s__{k}"]) if null_safe else t[f"t__{k}"] == s[f"s__{k}"]) for k in key
    ]
    joined = t.join(s, cond, "full")

    types = {f.name: f.dataType for f in target.schema.fields}

    def S(c: str) -> Column:
        if c in src_cols:
            return F.col(f"s__{c}")
        return F.lit(None).cast(types[c]) if c in types else F.lit(None)

    def T(c: str) -> Column:
        return F.col(f"t__{c}")

    matched = F.col("t__present").isNotNull() & F.col("s__present").isNotNull()
    inserted = F.col("t__present").isNull()
    out = []
    for c in cols:
        if c in update:
            upd = update[c](S, T)
        elif default_update == "source" and c in src_cols:
            upd = S(c)
        else:
            upd = T(c)
        ins = insert[c](S, T) if c in insert else S(c)
        expr = F.when(matched, upd).when(inserted, ins).otherwise(T(c))
        out.append(expr.cast(types[c]).alias(c))
    origin = F.when(matched, F.lit("matched")).when(inserted, F.lit("inserted")).otherwise(F.lit("kept"))
    return joined.select(*out, origin.alias(ORIGIN))
