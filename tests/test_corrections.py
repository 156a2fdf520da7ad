"""Results kept up to date from changed rows equal a full rebuild."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracelake.jobs import corrections, history, loads
from tracelake.plans import loads as L
from tracelake.sources.ranges import PART

CUT = "2026-03-20 00:00:00"
SUBJECTS = corrections.HISTORY_SUBJECTS


def _histories(spark, folder, end):
    return history.history_of({s: loads.load_central(spark, folder, name, loads.WINDOW_START, end) for s, name in SUBJECTS.items()})


def _counted(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_updated_histories_equal_a_rebuild(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    stored = str(tmp_path / "histories")
    changes = corrections.panel_history_changes(spark, folder, CUT, stored)
    before, after = (_histories(spark, folder, end) for end in (CUT, loads.WINDOW_END))
    updated = spark.read.parquet(stored)
    assert _counted(updated, after.columns) == _counted(after, after.columns)
    expected = _counted(after, history.RECORD)
    expected.subtract(_counted(before, history.RECORD))
    assert {tuple(r)[:-1]: r.change for r in changes.collect()} == {k: n for k, n in expected.items() if n}


def test_a_source_row_that_moves_takes_its_central_row_along(spark, tmp_path):
    spec = L.SubjectSpec("x", "x", ("fab", "slot"), pre_keys=(("fab", "source"),), partition_by=("fab",))
    schema = "fab string, source int, slot int, value string, update_dtm timestamp_ntz"
    total = Counter()

    def load(rows):
        feed = spark.createDataFrame(rows, schema).withColumn("update_dtm", F.expr("timestamp_ntz'2026-03-01' + make_dt_interval(slot, int(length(value)))"))
        feed = feed.withColumn("process_stage", F.lit("A"))
        for r in L.load_changes(spark, feed, str(tmp_path / "t"), spec, None, None, F.expr("timestamp_ntz'2026-04-01'")).collect():
            total[r.fab, r.slot, r.value] += r.change
        return {k for k in +total}

    assert load([("a", 1, 1, "xxx", None), ("a", 2, 1, "x", None)]) == {("a", 1, "xxx")}
    # The first source row moves to another slot: the second one shows again where it was.
    assert load([("a", 1, 2, "xxxx", None)]) == {("a", 1, "x"), ("a", 2, "xxxx")}
    assert min(total.values()) == 0


def test_histories_of_unchanged_panels_stay(spark, tmp_path):
    rows = [(k, f"2026-03-0{1 + k % 5}", "test", 1, "A", str(k), None, 1) for k in range(40)]
    schema = "tft_chip_id_rrn int, t string, subject string, fab_code int, process_stage string, code string, grade string, change long"

    def changes(rows):
        made = spark.createDataFrame(rows, schema).withColumn("event_time", F.col("t").cast("timestamp_ntz"))
        return made.withColumns({"tft_chip_id_rrn": F.col("tft_chip_id_rrn").cast("decimal(30,0)"), "fab_code": F.col("fab_code").cast("decimal(6,0)")}).select(*history.RECORD, "change")

    path = tmp_path / "t"
    corrections.with_ranges(spark, str(path), changes(rows).select(history.KEY), history.KEY, [history.KEY], ranges=4)
    corrections.apply_changes(spark, str(path), changes(rows))
    before = {p: p.stat().st_mtime_ns for p in path.rglob("*.parquet")}
    # One record goes, another comes twice; a removal without a record to remove changes nothing else.
    out = corrections.apply_changes(spark, str(path), changes([(*rows[0][:7], -1), (0, None, "qa", 1, "A", "new", None, 2)]))
    assert [(r.seq, r.code) for r in out.where("tft_chip_id_rrn = 0").orderBy("seq").collect()] == [(1, "new"), (2, "new")]
    changed = {p.parent.name for p in before.keys() ^ set(path.rglob("*.parquet"))}
    assert changed == {f"{PART}=0"} and len({p.parent for p in before}) == 4 and out.count() == 41


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_corrected_counts_equal_a_rebuild(spark, data_root, tmp_path, name):
    folder = f"{data_root}/{name}"
    found = corrections.wip_corrections(spark, folder, corrected=str(tmp_path / "wip"))
    final = history.wip_by_day(spark, folder)
    assert _counted(spark.read.parquet(str(tmp_path / "wip")), final.columns) == _counted(final, final.columns)
    final = {(r.day, r.stage, r.fab_code): r.n_panels for r in final.collect()}
    expected = {}
    moves = history.stage_moves(spark, folder)
    for day in ("2026-03-09", "2026-03-17", "2026-03-31"):
        end = F.date_add(F.lit(day).cast("date"), 1)
        scraps = loads.load_central(spark, folder, "scrap", loads.WINDOW_START, spark.range(1).select(end.cast("string")).first()[0])
        published = {(r.day, r.stage, r.fab_code): r.n_panels for r in history.daily_positions(moves, scraps, day, day).collect()}
        final_of_day = {k: n for k, n in final.items() if str(k[0]) == day}
        expected |= {k: (published.get(k, 0), final_of_day.get(k, 0)) for k in published | final_of_day if published.get(k, 0) != final_of_day.get(k, 0)}
    days = {str(k[0]) for k in expected} | {"2026-03-09", "2026-03-17", "2026-03-31"}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect() if str(r.day) in days} == expected
