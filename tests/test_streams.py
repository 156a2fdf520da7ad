"""Streaming loads equal the batch loads, and a restart resumes without reapplying batches."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tracelake.jobs import loads, master
from tracelake.plans import master as P
from tracelake.plans import schemas
from tracelake.session import ts_lit
from tracelake.streaming.master_stream import stream_master_merge
from tracelake.streaming.subject_stream import stream_subject_load

NOW = dt.datetime(2026, 5, 1, 0, 0)


def _rows(df, drop=("loaded_at",)):
    return sorted(tuple(str(v) for v in r) for r in df.drop(*drop).collect())


def _split_feed(src: str, folder, parts: int):
    """Write the feed's rows as several files, in update order, to drive several batches."""
    table = pq.read_table(src).sort_by([("update_dtm", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = folder / f"part-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("subject", ["defect", "material"])
def test_stream_equals_batch_load_and_survives_restart(spark, data_root, tmp_path, subject):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _split_feed(f"{data_root}/odd/{subject}_feed.parquet", staged, 3)
    for p in parts[:2]:
        p.rename(feed_dir / p.name)
    root = tmp_path / "stream"
    args = (subject, str(feed_dir), str(root / "table"), str(root / "batches"), str(root / "checkpoint"), NOW)
    stream_subject_load(spark, *args, max_files_per_trigger=1, start=loads.WINDOW_START, end=loads.WINDOW_END)
    committed = lambda: sorted(p.name for p in (root / "checkpoint" / "commits").iterdir() if not p.name.startswith("."))
    kept = lambda: sorted(p.name for p in (root / "batches").iterdir())
    # Of the merged copies only the newest is still needed, for a retry.
    assert (committed(), kept()) == (["0", "1"], ["batch=000000000001"])
    # The rest of the feed arrives after a stop; the restart must only process it.
    parts[2].rename(feed_dir / parts[2].name)
    final = stream_subject_load(spark, *args, max_files_per_trigger=1, start=loads.WINDOW_START, end=loads.WINDOW_END)
    assert committed() == ["0", "1", "2"] and kept()[-1] == "batch=000000000002"
    assert _rows(final) == _rows(getattr(loads, f"load_{subject}_central")(spark, f"{data_root}/odd"))


def test_master_stream_equals_batch_merge(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    paths = {s: f"{folder}/{name}.parquet" for s, name in schemas.STAGE_TABLES.items()}
    streamed = stream_master_merge(
        spark, paths, f"{folder}/panel_master.parquet", str(tmp_path / "b"), str(tmp_path / "c"), NOW
    )
    batch = P.merge_all(
        spark.read.parquet(f"{folder}/panel_master.parquet"), master.stage_tables(spark, folder), ts_lit(NOW)
    )
    assert _rows(streamed, ()) == _rows(batch, ())


def test_batch_clock_is_reused_on_retry(spark, tmp_path):
    from tracelake.streaming.batches import batch_clock, finished_batches

    root = str(tmp_path / "batches")
    first = batch_clock(spark, root, 3)
    assert batch_clock(spark, root, 3) == first
    assert finished_batches(spark, root) == []
