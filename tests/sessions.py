"""Spark session setup and fault injection helpers for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from dewline.session import build_session


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local Spark session that stores its checkpoints and warehouse under ``base_dir``."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()
