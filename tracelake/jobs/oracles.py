"""DuckDB SQL, one ``.sql`` file per job beside the job modules.

Each file states, over the input tables registered as views under their own
names, what a job returns.  Jobs whose output holds a run time (such as
``loaded_at``) or an estimate have no file.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files("tracelake.jobs") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
