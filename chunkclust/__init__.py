"""chunkclust: chunked single-pass clustering and k-means on Spark DataFrames.

Points stay distributed; only per-run cluster summaries (bounded by the run
settings, never by the data) travel to the driver and back as broadcasts.
Every run of a batch is computed side by side, keyed by ``run_id``, so one
Spark job serves all runs of a Lloyd iteration or of a chunk round.
"""

__version__ = "0.1.0"
