"""Steps whose cost must not grow faster than their tables."""

import datetime as dt
import random

import pyarrow.parquet as pq
from tracelake.jobs.defects import defects_during
from tracelake.plans import loads as L
from tracelake.session import ts_lit
from tracelake.sources import sinks
from tracelake.sources.tables import read_table


def test_panels_during_a_change_are_summed_not_collected(spark, capsys):
    draw = random.Random(4)
    moment = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(hours=draw.randrange(24 * 6))
    spans = [sorted((moment(), moment())) for _ in range(40)]
    changes = [(draw.choice((1, 2)), "FEOL", f"PC{i}", *span) for i, span in enumerate(spans)]
    defects = [(draw.choice((1, 2, None)), "FEOL", draw.choice((*range(12), None)), draw.choice((moment(), moment(), None))) for _ in range(400)]
    table = spark.createDataFrame(changes, "fab_code int, process_stage string, pcc_code string, first_time timestamp_ntz, last_time timestamp_ntz")
    table = table.withColumn("fab_code", table.fab_code.cast("decimal(6,0)"))
    rows = spark.createDataFrame(defects, "fab_code int, process_stage string, tft_chip_id_rrn int, test_time timestamp_ntz")
    found = defects_during(table, rows)
    results = {r.pcc_code: (r.n_defects, r.n_panels) for r in found.collect()}
    for fab, _, code, first, last in changes:
        hits = [panel for f, _, panel, at in defects if f == fab and at and first <= at <= last]
        assert results[code] == (len(hits), len({*hits} - {None}))
    found.explain()
    assert "tft_chip_id_rrn" not in capsys.readouterr().out


def test_reclustered_files_are_sorted_and_apart(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("id % 2 AS part", "pmod(hash(id), 100000) AS at", "id")
    path = str(tmp_path / "table")
    sinks.overwrite(rows.repartition(12), path, ["part"])
    back = sinks.recluster(spark, path, rows.schema, ["part"], ["at"], target_file_bytes=40_000)
    assert back.count() == 40_000 and sorted(r.id for r in back.collect()) == list(range(40_000))
    for part in (0, 1):
        files = [pq.ParquetFile(f).read()["at"].to_pylist() for f in (tmp_path / "table" / f"part={part}").glob("*.parquet")]
        assert 1 < len(files) < 12 and all(f == sorted(f) for f in files)
        files.sort()
        assert all(a[-1] <= b[0] for a, b in zip(files, files[1:]))


def test_loads_write_their_rows_once_before_the_table(spark, data_root, tmp_path, monkeypatch):
    names, staged = [], sinks.staged
    monkeypatch.setattr(sinks, "staged", lambda spark, df, name, *more: names.append(name) or staged(spark, df, name, *more))
    spec, run = L.SUBJECTS["scrap"], ts_lit("2026-05-01 00:00:00")
    feed = read_table(spark, f"{data_root}/sf0.001", spec.feed)
    loaded = L.load_subject(spark, feed, str(tmp_path / "loaded"), spec, None, None, run)
    assert names == [] and loaded.count() > 0
    changes = [L.load_changes(spark, feed, str(tmp_path / "changed"), spec, a, b, run) for a, b in ((None, "2026-03-20 00:00:00"), ("2026-03-20 00:00:00", None))]
    assert names == ["batch", "batch", "before"]
    assert sum(r.change for c in changes for r in c.select("change").collect()) == loaded.count()
