"""Tables along a Hilbert curve keep their rows, and filters on any of the columns skip files."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tracelake.jobs import defects
from tracelake.sources import sinks
from tracelake.sources.curve import curve_place, file_ranges, store_along_curve

SCHEMA = "day timestamp_ntz, fab decimal(6,0), code string, chip long, note string"


@pytest.mark.parametrize(("n", "bits"), [(2, 4), (3, 3), (4, 2), (5, 1)])
def test_the_curve_steps_from_cell_to_neighbouring_cell(spark, n, bits):
    cells = list(itertools.product(range(1 << bits), repeat=n))
    rows = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(n)))
    found = rows.withColumn("place", curve_place([F.col(c) for c in rows.columns], bits)).orderBy("place").collect()
    assert [r.place for r in found] == list(range(len(cells)))
    assert all(sum(abs(a[i] - b[i]) for i in range(n)) == 1 for a, b in itertools.pairwise(found))


def test_filters_on_each_column_read_fewer_files(spark, tmp_path):
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = [
        (start + dt.timedelta(hours=draw.randrange(600)), Decimal(draw.randrange(40)), f"{draw.randrange(90):02}", 7 if draw.random() < 0.3 else draw.randrange(5000), "x")
        for _ in range(20_000)
    ]
    rows += [(None, None, None, None, None), (None, Decimal(3), "", 7, "y"), (None, Decimal(3), "", 7, "y")]
    source, target = str(tmp_path / "a"), str(tmp_path / "b")
    table = spark.createDataFrame(rows, SCHEMA)
    sinks.overwrite(table, source)
    columns = ["day", "fab", "code", "chip"]
    out = store_along_curve(spark, source, target, table.schema, columns, least_files=64)
    assert out.exceptAll(table).isEmpty() and out.count() == len(rows)
    files = file_ranges(out, columns).collect()
    assert len(files) > 50 and sum(f.n for f in files) == len(rows)
    for c, value in {"day": start + dt.timedelta(hours=300), "fab": 20, "code": "45", "chip": 3000}.items():
        read = [f for f in files if f[f"least_{c}"] is not None and f[f"least_{c}"] <= value <= f[f"greatest_{c}"]]
        assert len(read) <= 0.55 * len(files), c


def test_an_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], SCHEMA)
    sinks.overwrite(table, str(tmp_path / "a"))
    assert store_along_curve(spark, str(tmp_path / "a"), str(tmp_path / "b"), table.schema, ["day", "fab"]).isEmpty()


def test_stored_defects_are_all_there(spark, data_root):
    found = defects.recluster_defects_by_curve(spark, f"{data_root}/odd")
    assert found.agg(F.sum("n")).first()[0] == spark.read.parquet(f"{data_root}/odd/defect_feed.parquet").count()
