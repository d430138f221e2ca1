"""chatledger: Spark jobs for chat-message and delivery-status analytics.

The package turns two raw tables -- messages and their delivery-status events --
into an enriched ``message_status`` table, finds repeated and near-repeated
messages with time-bounded self-joins, runs data-quality checks and computes
weekly dashboard feeds.  Every operator is a lazy function from DataFrames to
DataFrames; nothing is collected to the Spark driver.

Layout:

* ``chatledger.functions``  -- column expressions (weeks, elapsed time, similarity)
* ``chatledger.sources``    -- raw-table readers, CSV/workbook decoding, catalog writes
* ``chatledger.operators``  -- lifecycle pivot, pair joins, flags, checks, metrics
* ``chatledger.plans``      -- stored-table jobs and the named queries over a data folder
* ``chatledger.streaming``  -- incremental (Structured Streaming) versions of the jobs
"""

__version__ = "0.1.0"
