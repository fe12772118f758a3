"""Compare a Spark result with the rows of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = [
    "stock_prices", "stock_dividends", "visit_lines", "audit_messages", "sentence_messages",
    "word_requests", "prose_lines", "salaries", "salary_changes", "salary_feed", "salary_export",
    "student_scores", "timestamp_texts", "documents", "embeddings",
]


def duck(sql: str, tables_dir: str):
    """Run DuckDB SQL with every input table registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def canonical_rows(rows):
    out = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_result, columns=None):
    """Compare a Spark result with DuckDB rows as multisets, floats to 6 places."""
    names, drows = duck_result
    cols = columns or spark_df.columns
    assert list(cols) == list(names), (cols, names)
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    s, d = canonical_rows(srows), canonical_rows(drows)
    if s != d:
        only_s = [r for r in s if r not in d][:10]
        only_d = [r for r in d if r not in s][:10]
        raise AssertionError(f"{len(s)} vs {len(d)} rows; only spark: {only_s}; only duckdb: {only_d}")
