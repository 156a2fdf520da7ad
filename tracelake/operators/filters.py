"""Row filters and key fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.session import ts_lit

# The stage groups a filter may name; CELL covers FEOL and BEOL.
STAGE_GROUPS = {
    "ARRAY": ("ARRAY",),
    "FEOL": ("FEOL",),
    "BEOL": ("BEOL",),
    "CELL": ("BEOL", "FEOL", "CELL"),
    "MODULE": ("MODULE",),
}


def in_window(df: DataFrame, col: str, start, end, closed: bool = False) -> DataFrame:
    """Rows with ``col`` in ``[start, end)``, or ``[start, end]`` when ``closed``; NULL never qualifies."""
    upper = F.col(col) <= ts_lit(end) if closed else F.col(col) < ts_lit(end)
    return df.where((F.col(col) >= ts_lit(start)) & upper)


def loaded_by(df: DataFrame, col: str, cutoff, inclusive: bool = True) -> DataFrame:
    """Hide rows loaded after the cutoff (``<=`` when inclusive, else ``<``)."""
    c = F.col(col)
    return df.where(c <= ts_lit(cutoff) if inclusive else c < ts_lit(cutoff))


def in_stages(df: DataFrame, group: str, col: str = "process_stage") -> DataFrame:
    """The trimmed stage is in a group (CELL means BEOL, FEOL or CELL)."""
    return df.where(F.trim(F.col(col)).isin(*STAGE_GROUPS[group]))


def in_sites(
    df: DataFrame,
    include: list | None = None,
    exclude: list | None = None,
    not_null: list[str] | tuple = (),
    col: str = "fab_code",
) -> DataFrame:
    """Fab allow and deny lists plus required columns; a NULL fab fails both lists."""
    cond: Column = F.lit(True)
    if include is not None:
        cond = cond & F.coalesce(F.col(col).isin(*include), F.lit(False))
    if exclude is not None:
        cond = cond & F.coalesce(~F.col(col).isin(*exclude), F.lit(False))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def lookup(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose key is among ``keys`` (a semi join, so rows are never multiplied)."""
    return df.join(keys.select(*on).where(F.col(on[0]).isNotNull()), on, "left_semi")


def fill_keys(df: DataFrame, cols: list[str], sentinel: str = "-") -> DataFrame:
    """A NULL string key part becomes the sentinel; '' and white space stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(sentinel)) for c in cols})
