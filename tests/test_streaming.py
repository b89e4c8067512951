"""Streaming jobs: results after stops, restarts, replays, late and repeated input."""

import datetime as dt
import os

import pandas as pd

from helpers import spark_rows

COLUMNS = ["event_id", "src", "dst", "action", "event_time", "ingest_time", "client"]


def t(h, m=0):
    return dt.datetime(2026, 11, 1) + dt.timedelta(hours=h, minutes=m)


def drop_events(folder, name, rows):
    """Write one made-up event file into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    df = pd.DataFrame(rows, columns=COLUMNS)
    for c in ("event_id", "src", "dst"):
        df[c] = df[c].astype("Int64")
    for c in ("event_time", "ingest_time"):
        df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    df.to_parquet(os.path.join(folder, name), index=False)


def drop_text(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


def forget_last_commit(checkpoint):
    """Make the last micro-batch look unfinished, as after a crash during its write."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


E1 = (1, 1, 2, "follow", t(1), t(1), "web")
E2 = (2, 2, 1, "follow", t(2), t(2), "ios")
E3 = (3, 3, 1, " Follow", t(2, 30), t(2, 31), None)
E4 = (4, 1, 2, "unfollow", t(0, 30), t(3), "web")  # older than E1: must not undo it
E5 = (5, 1, 2, "unfollow", t(4), t(4), "web")
E6 = (6, 4, 5, "unfollow", t(4), t(4), "api")
E7 = (7, 3, 1, "mute", t(4), t(4), "api")


def test_keyed_log_reads_through_snapshots(spark, workdir):
    from quiver.streaming import tables

    path = os.path.join(workdir, "log")
    schema = "k long, v long"
    write = tables.upsert_writer(path, ["k"], schema, compact_every=2)
    for batch_id, rows in enumerate([[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21)], [(4, 40)]]):
        write(spark.createDataFrame(rows, schema), batch_id)
    assert tables.complete_batches(spark, os.path.join(path, "_snapshots"), prefix="at=") == [2, 4]
    assert spark_rows(tables.read_keyed(spark, path, ["k"], schema)) == [(1, 11), (2, 21), (3, 30), (4, 40)]
