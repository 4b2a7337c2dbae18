"""Compare a job's DataFrame with its reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb

from collectra.plans.oracles import sql_for


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def oracle_rows(root: str, name: str, columns: list[str]) -> list[tuple]:
    con = duck(root)
    rel = con.sql(sql_for(name))
    got = rel.fetchall()
    cols = [d[0] for d in rel.description]
    idx = [cols.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)


def assert_matches_oracle(df, root: str, name: str) -> None:
    mine = rows_of(df)
    ref = oracle_rows(root, name, df.columns)
    assert len(mine) == len(ref), f"{name}: {len(mine)} rows vs oracle {len(ref)}"
    diff = [a for a, b in zip(mine, ref) if a != b]
    assert mine == ref, f"{name}: first differing rows {diff[:3]}"
