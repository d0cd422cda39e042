"""Compare a Spark result with a DuckDB result over the same parquet tables."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql)


def _spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()], df.columns


def _duck_rows(cur, columns):
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = cur.fetchall()
    out = []
    for r in rows:
        vals = []
        for v, t in zip(r, types):
            if v is not None and t.startswith("TIMESTAMP"):
                import datetime as dt
                if v.tzinfo is None:
                    v = v.replace(tzinfo=dt.timezone.utc)
                vals.append(int(round(v.timestamp() * 1_000_000)))
            elif v is not None and t == "DATE":
                vals.append(v.isoformat())
            elif isinstance(v, (list, dict)):
                vals.append(json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out, names


def _drop_nulls(value):
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def _canonical_json(text):
    """Nested values compare as JSON with NULL fields dropped (Spark's to_json omits them)."""
    try:
        return json.dumps(_drop_nulls(json.loads(text)), sort_keys=True, ensure_ascii=False)
    except (TypeError, ValueError):
        return text


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        return v
    return str(v)


def assert_same(df: DataFrame, sql: str, folder: str, ignore: tuple[str, ...] = (), json_cols: tuple[str, ...] = ()):
    srows, scols = _spark_rows(df)
    drows, dcols = _duck_rows(duck(sql, folder), scols)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    keep = [i for i, c in enumerate(scols) if c not in ignore]
    nested = {i for i, f in enumerate(df.schema.fields)
              if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))}
    srows = [tuple(_canonical_json(v) if i in nested and v is not None else v for i, v in enumerate(r))
             for r in srows]
    drows = [tuple(_canonical_json(v) if i in nested and isinstance(v, str) else v for i, v in enumerate(r))
             for r in drows]
    json_idx = {i for i, c in enumerate(scols) if c in json_cols}

    def key(row):
        return tuple(_norm(row[i]) if i not in json_idx else str(row[i]) for i in keep)

    s = sorted((key(r) for r in srows), key=repr)
    d = sorted((key(r) for r in drows), key=repr)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    diffs = [(a, b) for a, b in zip(s, d) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
