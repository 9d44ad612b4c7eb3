"""Each query with reference SQL agrees with it, as a multiset, on the stored test tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from faultline.plans import feeds, generation, signals, streams, topics
from tests.compare import diff, duck_rows, multiset, spark_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "faultline" / "plans" / "sql"
JOBS = {**{n: getattr(m, n) for m in (feeds, topics, generation, streams) for n in dir(m) if not n.startswith("_")},
        "fault_signal_counts": signals.fault_signal_counts, "unify_events": feeds.store_unified_events}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    con = _duck(tables_dir)
    columns, expected_rows = duck_rows(con, (SQL_DIR / f"{name}.sql").read_text())
    actual = JOBS[name](spark, tables_dir)
    assert set(columns) <= set(actual.columns)
    expected = multiset(expected_rows, columns)
    got = multiset(spark_rows(actual, columns), columns)
    only_sql, only_spark = diff(expected, got)
    assert expected == got, f"{len(expected - got)} rows only in SQL: {only_sql}\n" \
        f"{len(got - expected)} rows only in Spark: {only_spark}"
