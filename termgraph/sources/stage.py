"""Stage tables: intermediate results saved to storage between job steps.

A stage is a columnar dataset (Parquet by default, ORC allowed) written with a chosen
compression codec, replacing any earlier stage at the same location, so a failed step can be
rerun from the saved earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGE_FORMATS = ("parquet", "orc")


def save_stage(df: DataFrame, path: str, fmt: str = "parquet", compression: str = "snappy") -> None:
    if fmt not in STAGE_FORMATS:
        raise ValueError(f"stage format must be one of {STAGE_FORMATS}")
    df.write.mode("overwrite").format(fmt).option("compression", compression).save(path)


def load_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt not in STAGE_FORMATS:
        raise ValueError(f"stage format must be one of {STAGE_FORMATS}")
    return spark.read.format(fmt).load(path)


def roundtrip_stage(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", compression: str = "snappy") -> DataFrame:
    """Save ``df`` as a stage and return the table read back from it."""
    save_stage(df, path, fmt, compression)
    return load_stage(spark, path, fmt)
