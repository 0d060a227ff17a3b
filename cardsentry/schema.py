"""Column names and the raw export schema of card transactions.

The raw export carries one row per card transaction.  Names follow the export
(``Time``, ``V1``..``V28``, ``Amount``, ``Class``) so that the tables can be
read without renaming.  All names are defaults: every operator takes them as
arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "txn_id"
TIME = "Time"
AMOUNT = "Amount"
LABEL = "Class"
MERCHANT = "merchant_id"
LINEAGE = "src_file"
INGESTED_AT = "ingestion_timestamp"
SILVER_AT = "create_silver_timestamp"

# The 28 anonymised numeric components of the export, in feature order.
COMPONENTS = [f"V{i}" for i in range(1, 29)]

# Features passed to the model unchanged, in vector order, then the one scaled feature.
PASSTHROUGH = [TIME, *COMPONENTS]
SCALED = [AMOUNT]
FEATURES = [*PASSTHROUGH, *SCALED]

RAW_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField(TIME, T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in COMPONENTS]
    + [
        T.StructField(AMOUNT, T.DoubleType()),
        T.StructField(LABEL, T.IntegerType()),
        T.StructField(MERCHANT, T.LongType()),
        T.StructField(LINEAGE, T.StringType()),
    ]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()
# Every raw column except the file a row came in: the identity of a transaction.
BUSINESS_COLUMNS = [c for c in RAW_COLUMNS if c != LINEAGE]


# Models scored in the stored score table, and its columns.
MODEL = "model"
FOLD = "fold"
PREDICTION = "prediction"
PROB_ONE = "prob_one"
SCORED_AT = "scored_at"

# Seed of every reproducible draw unless a caller passes another.
DEFAULT_SEED = 42
