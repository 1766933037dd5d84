"""Session-level helpers: the shared work folder and bounded driver collects."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write snapshots, stream state and lineage cuts below it, so every executor
    and the driver see the same files. When the setting is absent, a checkpoint
    directory set on the context is used; failing that, a local-mode session (as in
    tests) gets a fresh folder once per session. A cluster session without a shared
    folder is an error: a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        current = sc.getCheckpointDir()
        if current:
            _LOCAL_FALLBACK[key] = current.rstrip("/")
        elif not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        else:
            folder = tempfile.mkdtemp(prefix="tillwise-")
            log.warning("spark.checkpoint.dir is unset; using local folder %s", folder)
            sc.setCheckpointDir(folder)
            _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/tillwise/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used between iterations of level-wise and iterative algorithms so that a lost
    executor recomputes from the checkpoint rather than from the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a table and read again.

    Cuts the lineage as :func:`cut_lineage` does. Spark also learns the real size of the rows,
    where a checkpoint keeps the estimate of the plan behind it: in a loop with joins those
    estimates multiply until planning takes longer than the work.
    """
    folder = new_work_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def partitions_for(rows: int, rows_per_partition: int = 100_000) -> int:
    """Partition count for a table of ``rows`` small rows that is scanned many times."""
    return max(1, -(-rows // rows_per_partition))


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a parameter-sized DataFrame, failing if it is larger than ``max_rows``.

    Only tables whose size is bounded by construction (parameter sets, centres,
    histogram bins, cluster profiles) are brought to the driver, and the bound is
    checked rather than assumed.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows
