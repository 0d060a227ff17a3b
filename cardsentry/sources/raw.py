"""Reading raw export files.

Export files are header CSVs.  They are read either with the declared export
schema (the default: no inference pass over the data) or with types inferred
from the text and then cast to the export schema, so both paths give the same
types.  A field that cannot be read as its type becomes null and its row is
counted as malformed, per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.schema import KEY, RAW_SCHEMA

CORRUPT_COL = "_corrupt_record"

# How the export writes special doubles and nulls.
CSV_OPTIONS = {
    "header": "true",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def read_raw_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = RAW_SCHEMA,
    infer: bool = False,
) -> DataFrame:
    """Raw rows of header CSV files, typed as ``schema``.

    With ``infer`` the types come from the text first (one extra pass) and are
    then cast to ``schema``.  The result carries ``_corrupt_record`` (the raw
    line of a row with an unreadable field, else null) and ``_source`` (the
    file path) for :func:`malformed_by_file`.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    p = [paths] if isinstance(paths, str) else list(paths)
    if infer:
        raw = reader.option("inferSchema", "true").csv(p)
        cols = []
        bad = F.lit(False)
        for field in schema.fields:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            bad = bad | (src.isNotNull() & cast.isNull())
            cols.append(cast.alias(field.name))
        return raw.select(
            *cols,
            F.when(bad, F.lit("unreadable field")).alias(CORRUPT_COL),
            F.col("_metadata.file_path").alias("_source"),
        )
    full = T.StructType(schema.fields + [T.StructField(CORRUPT_COL, T.StringType())])
    df = reader.schema(full).option("columnNameOfCorruptRecord", CORRUPT_COL).csv(p)
    # Spark parses only the fields that a query needs, and sees no fault in the others.  The hash, which
    # is never below the least integer, needs all of them, so every use of the column finds every fault.
    parsed = F.hash(*schema.fieldNames()) >= F.lit(-(2**31))
    return df.select(*schema.fieldNames(), F.when(parsed, F.col(CORRUPT_COL)).alias(CORRUPT_COL), F.col("_metadata.file_path").alias("_source"))


def malformed_by_file(read: DataFrame, key: str = KEY) -> DataFrame:
    """Rows, malformed rows and rows without a key, per source file of a :func:`read_raw_csv` result."""
    return read.groupBy(F.col("_source").alias("file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(CORRUPT_COL).cast("bigint").alias("malformed_rows"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("rows_without_key"),
    )


def typed_rows(read: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """The typed columns of a :func:`read_raw_csv` result, without bookkeeping columns."""
    return read.select(*schema.fieldNames())
