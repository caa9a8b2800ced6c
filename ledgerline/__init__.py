"""Order analytics on Spark.

Reads versioned order data (order versions, order lines, sellers and raw CSV
feed lines), keeps the best version of each business order, and builds the
order-line export, sales summaries, the status funnel, data-quality checks,
feed loads and upserts, synthetic data and streaming variants of the same jobs.

Every operator is a function from DataFrames to DataFrames built from Spark
built-ins; jobs in ``ledgerline.plans`` read tables from a folder and run them.
"""

from datetime import datetime

DEFAULT_AS_OF = datetime(2025, 1, 1)
DEFAULT_DAYS = 90
