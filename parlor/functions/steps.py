"""Steps of a job written to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parlor.session import require_checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, below the folder that `spark.checkpoint.dir` names."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str = "step") -> DataFrame:
    """`df` as a Parquet table in a fresh shared folder, read back.

    The plan behind it runs once, its lineage ends here, and later joins see
    its true size. The files stay until the checkpoint folder is cleaned, as
    those of `checkpoint()` do.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
