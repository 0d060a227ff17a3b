"""Stored tables: schema checks, idempotent batch writes and a load ledger.

Tables are Parquet folders.  A *batch table* keeps each load batch in its own
partition folder (``load_batch=<id>``), so:

* writing a batch again replaces only that batch (dynamic partition
  overwrite): a retried or re-run load never doubles rows;
* a write stages its files and moves the batch folder into place at commit,
  so a failed write leaves no partial batch;
* a ledger (``_loaded`` inside the table folder; Spark skips ``_`` paths when
  reading the table) records which batches committed, so a restarted load
  skips them.

Every append first compares the batch's column names and types with the
stored table's and refuses the whole batch on any difference, since Parquet
would silently accept a drifted file.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH_COL = "load_batch"
LEDGER_DIR = "_loaded"
SCHEMA_DIR = "_schema"


class SchemaDriftError(ValueError):
    """A batch's columns or types differ from the stored table's."""

    def __init__(self, drifted: list[str], detail: str):
        self.drifted = drifted
        super().__init__(f"schema drift in column(s) {', '.join(drifted)}: {detail}")


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """Schema of the table at ``path``, or None when no table is there yet."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def _type_map(schema: T.StructType, ignore: Iterable[str] = ()) -> dict[str, T.DataType]:
    skip = set(ignore)
    return {f.name: f.dataType for f in schema.fields if f.name not in skip}


def check_schema(batch: T.StructType, table: T.StructType, ignore: Iterable[str] = ()) -> None:
    """Raises :class:`SchemaDriftError` naming every column whose presence or type differs."""
    b, t = _type_map(batch, ignore), _type_map(table, ignore)
    drifted, parts = [], []
    for name in [*t.keys(), *[n for n in b if n not in t]]:
        if name not in b:
            drifted.append(name)
            parts.append(f"{name} missing from the batch")
        elif name not in t:
            drifted.append(name)
            parts.append(f"{name} not in the table")
        elif b[name] != t[name]:
            drifted.append(name)
            parts.append(f"{name} is {b[name].simpleString()}, table has {t[name].simpleString()}")
    if drifted:
        raise SchemaDriftError(drifted, "; ".join(parts))


class BatchTable:
    """A Parquet table written batch by batch, each batch idempotently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/{LEDGER_DIR}"

    @property
    def schema_path(self) -> str:
        return f"{self.path}/{SCHEMA_DIR}"

    def schema(self) -> T.StructType | None:
        """The stored columns, read from the schema record kept beside the data.

        Reading one small record avoids listing every batch folder of a large
        table on each append; a table without the record falls back to its files.
        """
        try:
            row = self.spark.read.text(self.schema_path).first()
        except AnalysisException:
            row = None
        if row is not None:
            return T.StructType.fromJson(json.loads(row[0]))
        s = stored_schema(self.spark, self.path)
        if s is None:
            return None
        return T.StructType([f for f in s.fields if f.name != BATCH_COL])

    def _record_schema(self, schema: T.StructType) -> None:
        text = json.dumps(schema.jsonValue())
        self.spark.createDataFrame([(text,)], "schema string").coalesce(1).write.mode("overwrite").text(self.schema_path)

    def write(self, rows: DataFrame, batch: F.Column | str, batches: list[str] | None = None) -> None:
        """Writes ``rows`` under their batch ids, replacing those batches only.

        ``batches`` names the batch ids where the caller knows them; otherwise
        they are taken from the rows.

        Refuses the write, with nothing stored, when the columns differ from
        the stored table's.  The ledger is updated after the data commit; a
        crash between the two only makes a restart rewrite the same batch.
        """
        stored = self.schema()
        if stored is not None:
            check_schema(rows.schema, stored, ignore=[BATCH_COL])
        else:
            self._record_schema(T.StructType([f for f in rows.schema.fields if f.name != BATCH_COL]))
        batch_col = F.col(batch) if isinstance(batch, str) else batch
        out = rows.withColumn(BATCH_COL, batch_col)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(self.path)
        )
        if batches is None:
            ids = out.select(F.col(BATCH_COL).alias("batch")).distinct()
        else:
            ids = self.spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1)
        done = ids.withColumn("committed_at", F.current_timestamp())
        done.write.mode("append").parquet(self.ledger_path)

    def loaded_batches(self) -> DataFrame:
        """Batch ids recorded as committed (empty before the first load)."""
        try:
            return self.spark.read.parquet(self.ledger_path).select("batch").distinct()
        except AnalysisException:
            return self.spark.createDataFrame([], "batch string")

    def read_batch(self, batch_id: str) -> DataFrame:
        """The rows of one batch, listing only that batch's folder (ids without path characters)."""
        stored = self.schema()
        if stored is None:
            raise FileNotFoundError(f"no table at {self.path}")
        try:
            return (
                self.spark.read.schema(stored)
                .option("basePath", self.path)
                .parquet(f"{self.path}/{BATCH_COL}={batch_id}")
            )
        except AnalysisException:
            # A batch that wrote no rows has no folder.
            return self.spark.createDataFrame([], stored)

    def read(self, with_batch: bool = False) -> DataFrame:
        """The stored rows; ``with_batch`` keeps the batch id column.

        A table whose batches had no rows so far is empty, with its recorded schema.
        """
        stored, files = self.schema(), stored_schema(self.spark, self.path)
        if stored is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = T.StructType(
            [f for f in stored.fields if f.name != BATCH_COL] + [T.StructField(BATCH_COL, T.StringType())]
        )
        df = self.spark.createDataFrame([], schema) if files is None else self.spark.read.schema(schema).parquet(self.path)
        return df if with_batch else df.drop(BATCH_COL)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes ``df`` as the whole table at ``path``, replacing an earlier snapshot."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_layer(spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """A stored layer: the table at path ``name`` when one is there, else the catalog table ``name``."""
    if stored_schema(spark, name, fmt) is not None:
        return spark.read.format(fmt).load(name)
    return spark.table(name)
