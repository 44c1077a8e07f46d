"""Stock alerts kept current from the stream of ledger movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import schema_of


def stock_alerts(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose stock is at or below their safety stock; no threshold, no alert."""
    return (totals.join(products.select("product_id", "safety_stock"), "product_id")
            .where(F.col("stock") <= F.col("safety_stock"))
            .select("product_id", "stock", "safety_stock", "movement_count", "last_movement_at"))


def start_stock_alerts(spark: SparkSession, ledger: str, products: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Read all movements that have arrived under ``ledger`` and write the alert list as ``target/version=<batch>``.

    The running totals live in the stream's state, one row per product, so a restart
    from ``checkpoint`` counts no movement twice. Each batch writes the whole list anew,
    which drops recovered products; a repeated batch replaces its own version.
    """
    signed = (F.when(F.col("change_type").isin(1, 3), F.col("change_quantity"))
               .when(F.col("change_type").isin(2, 4), -F.col("change_quantity")))
    totals = (spark.readStream.schema(schema_of("inventory_logs")).parquet(ledger)
              .withColumn("__signed", signed).where(F.col("__signed").isNotNull())
              .groupBy("product_id").agg(F.sum("__signed").alias("stock"), F.count(F.lit(1)).alias("movement_count"),
                                         F.max("created_at").alias("last_movement_at")))

    def write(batch: DataFrame, number: int) -> None:
        stock_alerts(batch, products).write.mode("overwrite").parquet(f"{target}/version={number}")

    return (totals.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
