"""Writers: warehouse tables, mart CSV files and the metrics document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar import schema as S


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` in full and return it re-read.

    Overwrite mode makes reruns idempotent; reading the written files back
    gives later steps a plan that starts from stored data with known sizes.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(df: DataFrame, path: str, order: Sequence) -> None:
    """Write a small, ordered report as one CSV file with a header, overwriting.

    Marts have one row per group, so a single ordered partition is cheap;
    the sort runs after the aggregation, on the mart's rows only.
    """
    (
        df.coalesce(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def empty_metrics(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], S.METRICS_DOCUMENT_SCHEMA)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored metrics document, or an empty one when none exists."""
    try:
        return spark.read.schema(S.METRICS_DOCUMENT_SCHEMA).json(path)
    except Exception as err:  # a missing document counts as empty
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return empty_metrics(spark)
        raise


def write_metrics(document: DataFrame, path: str) -> None:
    """Replace the metrics document (one JSON row) at ``path``."""
    document.select(*[f.name for f in S.METRICS_DOCUMENT_SCHEMA.fields]).coalesce(1).write.mode(
        "overwrite"
    ).json(path)


def metrics_document(summary: DataFrame, evaluation: DataFrame | None = None,
                     name: str = "metrics.json") -> DataFrame:
    """Build the one-row document from a training summary and evaluation rows."""
    spark = summary.sparkSession
    if evaluation is None:
        evaluation = spark.createDataFrame([], S.EVALUATION_ENTRY)
    entries = evaluation.agg(
        F.sort_array(F.collect_list(F.struct(*[f.name for f in S.EVALUATION_ENTRY.fields]))).alias("evaluation")
    ).withColumn("_k", F.lit(1))
    return (
        summary.withColumn("_k", F.lit(1))
        .join(entries, "_k")
        .select(
            F.lit(name).alias("document"),
            F.col("train_rows").cast("long"),
            F.col("test_rows").cast("long"),
            F.col("positive_rate").cast("double"),
            F.col("evaluation").cast(S.METRICS_DOCUMENT_SCHEMA["evaluation"].dataType),
        )
    )


def merge_evaluation(stored: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the fresh models' entries in the stored document, keep the rest.

    Returns the merged entries (with a ``replaced`` flag) and the merged
    one-row document. An empty stored document yields only fresh entries.
    """
    spark = stored.sparkSession
    fields = [f.name for f in S.EVALUATION_ENTRY.fields]
    kept = (
        stored.select(F.explode("evaluation").alias("e"))
        .select("e.*")
        .join(fresh.select(F.col("model").alias("_fresh")), F.col("model") == F.col("_fresh"), "left_anti")
        .select(*fields)
        .withColumn("replaced", F.lit(False))
    )
    entries = kept.unionByName(fresh.select(*fields).withColumn("replaced", F.lit(True)))
    head = stored.select("document", "train_rows", "test_rows", "positive_rate").unionByName(
        spark.createDataFrame([("metrics.json", None, None, None)], "document string, train_rows long, test_rows long, positive_rate double")
    ).orderBy(F.col("train_rows").isNull()).limit(1)
    listed = entries.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("evaluation"))
    document = head.withColumn("_k", F.lit(1)).join(listed.withColumn("_k", F.lit(1)), "_k").select(
        "document", "train_rows", "test_rows", "positive_rate",
        F.col("evaluation").cast(S.METRICS_DOCUMENT_SCHEMA["evaluation"].dataType),
    )
    return entries, document
