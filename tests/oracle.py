"""Run reference SQL in DuckDB over the Parquet tables and compare with a Spark result."""

import datetime
import math
import os

import duckdb

TABLES = [
    "corpus_lines", "lemma_entries", "teams", "team_attributes", "players", "player_attributes", "games",
    "survey_responses", "posts", "accounts", "places", "loan_applicants",
]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def compare(df, sql, data_dir):
    got = rows(df.collect())
    want = rows(duck(data_dir).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
