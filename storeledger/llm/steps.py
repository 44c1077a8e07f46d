"""Jobs in several steps that leave no intermediate files behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import cut_lineage


def release_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of a step as soon as its result is written.

    Call it before the step's DataFrames are made. Without it the files stay until the
    driver happens to collect its garbage, and a job in several steps fills the disks.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def finish_step(df: DataFrame) -> DataFrame:
    """The rows of ``df``, kept in the shared checkpoint folder."""
    return cut_lineage(df)
