"""Session helpers: lineage cutting, checkpoint storage and jobs side by side."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read
    from the session. Only a local-mode session without that setting gets a
    fresh private folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and cut its lineage.

    Used between the rounds of iterative jobs (neighbour search, Boruta) so
    that plans stay small and a lost executor recomputes from the checkpoint,
    not from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Materialise ``df`` like :func:`cut_lineage`, but as Parquet.

    Compressed columns take a fraction of the space, and later steps read only
    those they need. Partitions and the order of rows are not kept.
    """
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], T]], at_once: int = 3) -> list[T]:
    """Results of independent ``steps`` in their order, ``at_once`` of them
    running at a time: the jobs of one fill the cores that another leaves idle."""
    checkpoint_dir(spark)  # chosen before the steps start, so that they share it
    run = inheritable_thread_target(spark)(lambda step: step())
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(run, steps))
