"""Stored states of iterative jobs.

Each round of a loop writes its state as Parquet under the checkpoint folder,
or as a named snapshot, and reads it back: plans stay as short as one round's
and a lost executor costs one round at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.config import checkpoint_dir


def materialize(df: DataFrame, written: list[str] | None = None) -> DataFrame:
    """Write a loop state as Parquet under the checkpoint folder and read it
    back.  Unlike ``checkpoint()``, the re-read table's size estimate comes
    from its files, so estimates cannot compound from round to round (a
    self-join's estimate is a product, and its digits would double each
    round).  The new folder is added to ``written``, see :func:`store_state`."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/state-{uuid.uuid4().hex}"
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _hadoop_path(spark, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def snapshot_exists(spark, path: str) -> bool:
    """True when ``path`` holds a completely written snapshot."""
    p, fs = _hadoop_path(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    The rows go to a new attempt folder that is renamed to ``path`` once
    complete, so ``path`` only ever exists as a whole snapshot; a stopped
    run leaves an attempt folder behind and never a half-written snapshot."""
    spark = df.sparkSession
    attempt = f"{path}.attempt-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    commit_folder(spark, attempt, path)
    return spark.read.parquet(path)


def commit_folder(spark, attempt: str, path: str) -> None:
    """Give a completely written folder its final name."""
    src, fs = _hadoop_path(spark, attempt)
    dst, _ = _hadoop_path(spark, path)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit {path}")


def resume(spark, snapshot_dir: str | None, rounds: int | None = None) -> tuple[DataFrame | None, int]:
    """The last complete round snapshot under ``snapshot_dir`` and its round,
    none later than ``rounds``."""
    if snapshot_dir is None:
        return None, 0
    last = None
    k = 0
    while (rounds is None or k <= rounds) and snapshot_exists(spark, f"{snapshot_dir}/f{k}"):
        last = k
        k += 1
    if last is None:
        return None, 0
    return spark.read.parquet(f"{snapshot_dir}/f{last}"), last


def round_path(snapshot_dir: str | None, k: int) -> str | None:
    return f"{snapshot_dir}/f{k}" if snapshot_dir else None


def store_counting(state: DataFrame, snapshot: str | None, written: list[str]) -> tuple[DataFrame, int]:
    """Store a round's state and count its changed rows while writing it:
    an observed metric rides along the write, so quiescence is detected
    without a separate job."""
    obs = Observation(f"changed-{uuid.uuid4().hex[:12]}")
    stored = store_state(state.observe(obs, F.count(F.when(F.col("changed"), True)).alias("n")), snapshot, written)
    return stored, int(obs.get["n"])


def store_state(state: DataFrame, snapshot: str | None, written: list[str]) -> DataFrame:
    """Store a round's state, as a named snapshot when asked.

    ``written`` lists the unnamed folders that this loop wrote since the last
    round.  Only this state was made from them, so they are deleted."""
    spent = written.copy()
    written.clear()
    stored = materialize(state, written) if snapshot is None else write_snapshot(state, snapshot)
    for path in spent:
        folder, fs = _hadoop_path(state.sparkSession, path)
        fs.delete(folder, True)
    return stored
