"""Session helpers: sane defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "bracketry") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a private folder of its own, since a
    machine-local folder is unreachable from the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="bracketry-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


# Session setting naming the folder where jobs keep their tables, models and
# submissions when no path is passed.
OUTPUT_DIR_CONF = "spark.bracketry.outputDir"


def output_root(spark: SparkSession) -> str:
    """Folder for the tables, models and submissions a job keeps when given no path.

    ``spark.bracketry.outputDir`` names it; without that setting it is
    ``tables`` under the checkpoint root, a folder every executor can reach.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (root or f"{checkpoint_root(spark)}/tables").rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run's copy of table ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Packages shipped to applications of this process, kept until it ends because executors fetch them late.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Let Python tasks import this package on executors that do not have it installed.

    Call it before a DataFrame with Python functions runs; later calls in the
    same application do nothing.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.TemporaryDirectory(prefix=f"{package.name}-package-")
    archive = Path(folder.name, f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped[context.applicationId] = folder
