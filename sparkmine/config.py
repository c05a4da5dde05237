"""Session helpers: building a session and locating shared output folders.

Jobs that write reports, tables, models or streaming checkpoints need a folder
that every executor can reach.  The cluster names one in ``spark.checkpoint.dir``;
jobs read it from the session and never pick a machine-local folder on their
own.  ``spark.sparkmine.output.dir`` may point written outputs somewhere else.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.sparkmine.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "sparkmine",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution and the UI switched off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder of its
    own, so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return _parent_of_context_dir(root)
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sparkmine-")
    sc.setCheckpointDir(root)
    return root


def _parent_of_context_dir(context_dir: str) -> str:
    # setCheckpointDir adds a per-application sub-folder; outputs live beside it.
    return context_dir.rstrip("/").rsplit("/", 1)[0]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    checkpoint_root(spark)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/sparkmine"


def digest(*parts: str) -> str:
    """Short stable name for a set of inputs, so different inputs never share outputs."""
    h = hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()
    return h[:12]


#: Raised by hand when a streaming job's stored state changes its form.
STATE_VERSION = 1


def state_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder where a streaming ``job`` over ``inputs`` keeps its progress and output between runs."""
    return f"{output_root(spark)}/{job}-v{STATE_VERSION}-{digest(*inputs)}"


def run_path(spark: SparkSession, job: str) -> str:
    """A new folder for what one call of ``job`` writes, so that no other call can touch it."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether the Parquet table at ``path`` is one file rather than a folder of files."""
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
