"""Data-quality and cleaning reports over the raw transaction table.

Each function takes a session and a data folder and returns a DataFrame; the
``*_SQL`` constants state the same result in portable SQL over tables named
``card_txns`` and friends, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import quality as q
from cardsentry.operators.prevalence import daily_prevalence as prevalence_by_day
from cardsentry.operators.silver import silver_rows
from cardsentry.operators.weights import balanced_weights, class_balance as balance
from cardsentry.plans.tables import transactions
from cardsentry.schema import AMOUNT, BUSINESS_COLUMNS, FEATURES, KEY, LABEL, LINEAGE, MERCHANT, RAW_COLUMNS
from cardsentry.session import materialize

_BUSINESS = ", ".join(f'"{c}"' for c in BUSINESS_COLUMNS)

# Silver rows in SQL: valid rows, one per business tuple, keeping the smallest file name.
SILVER_ROWS_SQL = f"""
SELECT {_BUSINESS}, min(src_file) AS src_file
FROM card_txns
WHERE "Amount" >= 0 AND "Class" IN (0, 1)
GROUP BY ALL
"""


def silver(spark: SparkSession, data_dir: str, stored: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Silver rows of the raw transactions of ``data_dir``, with all columns or those named.

    With ``stored`` the rows are computed once into the shared checkpoint
    folder, for jobs that read silver more than once.
    """
    rows = silver_rows(transactions(spark, data_dir))
    rows = rows.select(*columns) if columns else rows
    return materialize(rows) if stored else rows


VALID_AMOUNT_ROWS_SQL = 'SELECT * FROM card_txns WHERE "Amount" >= 0'


def filter_valid_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose amount is present and not negative (NaN and +Infinity kept)."""
    return q.filter_valid_amount(transactions(spark, data_dir))


VALID_LABEL_ROWS_SQL = 'SELECT * FROM card_txns WHERE "Class" IN (0, 1)'


def filter_valid_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose label is 0 or 1."""
    return q.filter_valid_label(transactions(spark, data_dir))


DISTINCT_FULL_ROWS_SQL = "SELECT DISTINCT * FROM card_txns"


def distinct_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with exact full-row copies removed (a re-sent row stays once per file)."""
    return q.distinct_rows(transactions(spark, data_dir))


DUPLICATE_COUNTS_SQL = f"""
SELECT
  (SELECT count(*) FROM card_txns) AS input_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS distinct_rows,
  (SELECT count(*) FROM card_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS duplicate_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {_BUSINESS} FROM card_txns)) AS distinct_business_rows,
  (SELECT count(*) FROM card_txns) - (SELECT count(*) FROM (SELECT DISTINCT {_BUSINESS} FROM card_txns)) AS business_duplicate_rows
"""


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-row copies and business-column copies across files, before filtering."""
    return q.duplicate_counts(transactions(spark, data_dir))


RULE_VIOLATIONS_SQL = """
SELECT
  count(*) FILTER (WHERE "Amount" < 0) AS invalid_amount,
  count(*) FILTER (WHERE "Amount" IS NULL) AS null_amount,
  count(*) FILTER (WHERE isnan("Amount")) AS nan_amount,
  count(*) FILTER (WHERE "Class" IS NOT NULL AND "Class" NOT IN (0, 1)) AS invalid_class,
  count(*) FILTER (WHERE "Class" IS NULL) AS null_class
FROM card_txns
"""


def count_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each cleaning rule, broken values apart from missing ones."""
    return q.rule_violations(transactions(spark, data_dir))


def _null_profile_sql() -> str:
    parts = []
    for c in RAW_COLUMNS:
        is_double = c not in ("txn_id", "Class", "merchant_id", "src_file")
        nan = f'count(*) FILTER (WHERE isnan("{c}"))' if is_double else "0"
        inf = f'count(*) FILTER (WHERE isinf("{c}"))' if is_double else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
            f"{nan} AS nan_rows, {inf} AS infinite_rows FROM card_txns"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN and infinite counts for every raw column, before cleaning."""
    return q.null_profile(transactions(spark, data_dir))


DATA_QUALITY_SUMMARY_SQL = f"""
WITH raw AS (SELECT * FROM card_txns),
silver AS ({SILVER_ROWS_SQL}),
c AS (
  SELECT
    (SELECT count(*) FROM raw) AS input_rows,
    (SELECT count(*) FROM silver) AS kept_rows,
    (SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT {_BUSINESS} FROM raw)) AS duplicate_rows,
    (SELECT count(*) FROM raw WHERE "Amount" < 0) AS invalid_amount,
    (SELECT count(*) FROM raw WHERE "Class" IS NOT NULL AND "Class" NOT IN (0, 1)) AS invalid_class,
    (SELECT count(*) FROM raw WHERE "Amount" IS NULL) AS null_amount,
    (SELECT count(*) FROM raw WHERE "Class" IS NULL) AS null_class
)
SELECT input_rows, kept_rows, duplicate_rows, invalid_amount, invalid_class, null_amount, null_class,
       input_rows - kept_rows AS removed_rows,
       CASE WHEN input_rows = 0 THEN NULL ELSE 100.0 * (input_rows - kept_rows) / input_rows END AS pct_removed
FROM c
"""


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of cleaning the raw table into silver."""
    return q.quality_summary(transactions(spark, data_dir))


def _quality_by_sql(group: str, columns: str) -> str:
    return f"""
WITH d AS (SELECT {columns}, count(*) AS copies FROM card_txns GROUP BY ALL)
SELECT {group},
       sum(copies) AS input_rows,
       count(*) FILTER (WHERE "Amount" >= 0 AND "Class" IN (0, 1)) AS kept_rows,
       sum(copies) - count(*) AS duplicate_rows,
       coalesce(sum(copies) FILTER (WHERE "Amount" < 0), 0) AS invalid_amount,
       coalesce(sum(copies) FILTER (WHERE "Class" IS NOT NULL AND "Class" NOT IN (0, 1)), 0) AS invalid_class,
       coalesce(sum(copies) FILTER (WHERE "Amount" IS NULL), 0) AS null_amount,
       coalesce(sum(copies) FILTER (WHERE "Class" IS NULL), 0) AS null_class,
       100.0 * (sum(copies) - count(*) FILTER (WHERE "Amount" >= 0 AND "Class" IN (0, 1))) / sum(copies) AS pct_removed
FROM d GROUP BY {group}
"""


QUALITY_BY_SOURCE_FILE_SQL = _quality_by_sql(LINEAGE, "*")
QUALITY_BY_MERCHANT_SQL = _quality_by_sql(MERCHANT, _BUSINESS)


def quality_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counters per export file, each file judged on its own rows."""
    return q.quality_by_group(transactions(spark, data_dir))


def merchant_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counters per merchant account, over all files: a row sent again in a later file is a repeat.

    Repeats are counted per distinct row first, so an account that holds much
    of the table is spread over all tasks.
    """
    return q.quality_by_group(transactions(spark, data_dir).drop(LINEAGE), MERCHANT)


_ASSEMBLED = " AND ".join(f'"{c}" IS NOT NULL AND NOT isnan("{c}")' for c in FEATURES)

STAGE_ROW_COUNTS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT 'raw' AS stage, count(*) AS rows FROM card_txns
UNION ALL SELECT 'valid', count(*) FROM card_txns WHERE "Amount" >= 0 AND "Class" IN (0, 1)
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'assembled', count(*) FROM silver WHERE {_ASSEMBLED}
"""


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage from raw to feature-ready."""
    return q.stage_counts(transactions(spark, data_dir), FEATURES)


PREVIEW_ROWS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT txn_id, "Class", "Amount" FROM silver ORDER BY txn_id LIMIT 3
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` silver rows with the smallest transaction ids, ascending.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its n smallest
    and only those are merged.
    """
    return silver(spark, data_dir).select(KEY, LABEL, AMOUNT).orderBy(KEY).limit(n)


CLASS_BALANCE_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT count(*) AS n_samples,
       count(*) FILTER (WHERE "Class" = 0) AS negatives,
       count(*) FILTER (WHERE "Class" = 1) AS positives,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE "Class" = 1))::DOUBLE / count(*) END AS fraud_ratio,
       CASE WHEN count(*) FILTER (WHERE "Class" = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE "Class" = 0))::DOUBLE / count(*) FILTER (WHERE "Class" = 1) END AS pos_weight
FROM silver
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, prevalence and the negatives-over-positives weight of silver."""
    return balance(silver(spark, data_dir))


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT "Class", count(*) AS rows, (SELECT count(*) FROM silver)::DOUBLE / (2 * count(*)) AS weight
FROM silver GROUP BY "Class"
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights n / (2 * n_c) over silver rows."""
    return balanced_weights(silver(spark, data_dir))


DAILY_PREVALENCE_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL})
SELECT (DATE '2024-03-01' + CAST(floor("Time" / 86400) AS INTEGER)) AS event_day,
       count(*) AS rows,
       count(*) FILTER (WHERE "Class" = 1) AS positives,
       (count(*) FILTER (WHERE "Class" = 1))::DOUBLE / count(*) AS fraud_ratio
FROM silver GROUP BY 1
"""


def daily_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per event day over silver rows (late and re-sent rows counted once)."""
    return prevalence_by_day(silver(spark, data_dir))


MERCHANT_PREVALENCE_SQL = f"""
WITH silver AS ({SILVER_ROWS_SQL}),
raw AS (SELECT merchant_id, count(*) AS raw_rows FROM card_txns GROUP BY merchant_id),
s AS (SELECT merchant_id, count(*) AS silver_rows, count(*) FILTER (WHERE "Class" = 1) AS positives
      FROM silver GROUP BY merchant_id)
SELECT raw.merchant_id, raw.raw_rows, coalesce(s.silver_rows, 0) AS silver_rows, coalesce(s.positives, 0) AS positives,
       CASE WHEN coalesce(s.silver_rows, 0) = 0 THEN NULL ELSE s.positives::DOUBLE / s.silver_rows END AS fraud_ratio
FROM raw LEFT JOIN s USING (merchant_id)
"""


def merchant_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, silver rows, positives and fraud rate per merchant account.

    A few accounts carry a large share of all rows; both counts are
    aggregated partially in every task before the shuffle, so a hot account
    adds one partial row per task, not its rows.  The silver count comes from
    the per-business-tuple table, which already carries the merchant.
    """
    raw = transactions(spark, data_dir)
    g = q.business_groups(raw)
    valid = q.is_valid()
    per = g.groupBy("merchant_id").agg(
        F.sum("_copies").cast("bigint").alias("raw_rows"),
        F.count_if(valid).cast("bigint").alias("silver_rows"),
        F.count_if(valid & (F.col(LABEL) == F.lit(1))).cast("bigint").alias("positives"),
    )
    return per.withColumn(
        "fraud_ratio", F.try_divide(F.col("positives").cast("double"), F.col("silver_rows").cast("double"))
    )
