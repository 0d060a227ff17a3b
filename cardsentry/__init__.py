"""cardsentry: rare-event card-fraud classification as Spark DataFrame jobs.

The package turns raw card-transaction export files into bronze, silver and
gold tables, measures data quality, draws reproducible splits, builds robustly
scaled feature vectors, trains and scores class-weighted classifiers with
MLlib, and evaluates and selects models by cross-validation.  Every step is a
function from DataFrames to DataFrames, so Catalyst plans the work and only
small aggregates ever reach the driver.

Layout:
    functions/  column expressions (seeded draws, order-preserving buckets, ratios)
    operators/  DataFrame -> DataFrame building blocks
    sources/    raw file readers and table sinks
    plans/      ready-to-run jobs over a folder of tables, one per report or stage
    streaming/  Structured Streaming versions of the ingest, clean and report jobs
"""

__version__ = "0.1.0"
