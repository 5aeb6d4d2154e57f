"""What the text operators need from a Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitchside.sources.storage import ensure_checkpoint_dir

#: Rows that Spark hands to a Python task at once. Texts are long, so fewer than Spark's own 10,000.
BATCH_ROWS = 1000
#: Bytes after which such a batch ends early, so that very long texts don't pile up in a task.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Set the checkpoint folder and keep Arrow batches of long texts small."""
    ensure_checkpoint_dir(spark)
    for key, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        key = f"spark.sql.execution.arrow.{key}"
        if not 0 < int(spark.conf.get(key, None) or 0) <= most:
            spark.conf.set(key, str(most))


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete shuffle files that nothing needs any more.

    It does so when the driver's garbage is collected, which a loop over small
    tables would hardly ever cause, while its many shuffles fill the disks.
    """
    spark.sparkContext._jvm.System.gc()
