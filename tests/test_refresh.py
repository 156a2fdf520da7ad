"""The recurring run reports what each table gained, and gains nothing when repeated."""

import datetime as dt

from tracelake.jobs import loads, refresh
from tracelake.plans.loads import SUBJECTS


def test_a_repeated_run_inserts_nothing(spark, data_root, tmp_path):
    folder, root = f"{data_root}/odd", str(tmp_path / "tables")
    first = {r.table_name: r for r in refresh.refresh_all_tables(spark, folder, root=root).collect()}
    assert set(first) == {*SUBJECTS, "master"}
    assert all(r.n_after == r.n_before + r.n_inserted for r in first.values()) and first["defect"].n_updated > 0
    for subject in ("defect", "scrap"):
        whole = loads.load_central(spark, folder, subject, loads.WINDOW_START, loads.WINDOW_END)
        assert first[subject].n_after == whole.count()
    again = refresh.refresh_tables(spark, folder, root, "2026-03-20 00:00:00", loads.WINDOW_END, dt.datetime(2026, 6, 1))
    for r in again.collect():
        assert (r.n_before, r.n_inserted, r.n_after) == (first[r.table_name].n_after, 0, first[r.table_name].n_after)
