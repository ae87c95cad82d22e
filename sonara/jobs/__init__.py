"""Jobs: one function ``job(spark, data_dir) -> DataFrame`` per catalogue, profile,
cluster, similarity, search, service-log and refresh task."""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name.

    Each text runs over the input tables registered as views under their own
    names; the tests compare the jobs with it.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL.glob("*.sql"))}
