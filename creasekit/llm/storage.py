"""Cutting lineage between the passes of a job."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from creasekit.session import checkpoint_root, run_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder.

    Later passes read the stored rows, so an expensive scan is not repeated
    and a lost executor costs only its running tasks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store_round(df: DataFrame) -> DataFrame:
    """Write one round of a loop as a compressed table in the shared folder and read it back.

    Spark deletes shuffle files once the plan that made them is garbage
    collected. Asking for that here keeps the disk use of a long loop
    at about one round's.
    """
    spark = df.sparkSession
    path = run_folder(spark, "round")
    df.write.parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
