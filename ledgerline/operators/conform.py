"""One spelling for the keys, channels and statuses of stored order versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import ORDER_COLUMNS

REQUIRED = ["id", "external_id", "date", "channel", "status", "updated_at"]
_CASES = {"external_id": F.upper, "channel": F.lower, "status": F.lower}


def _conformed(name: str) -> Column:
    if name not in _CASES:
        return F.col(name)
    text = _CASES[name](F.btrim(F.col(name), F.lit(" \t\r\n")))
    return F.when(text != "", text).alias(name)


def conform_orders(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions with all required values, in one spelling, and the others as stored.

    Surrounding white space goes, keys become upper case, channels and
    statuses lower case, and empty text NULL. The second table has the stored values of versions that
    then lack a required value, and ``missing``, the names of those columns.
    Rows repeated exactly count once. Each table filters before it removes
    repeats, so a row is shuffled for one of them only.
    """
    absent = F.concat_ws(",", *[F.when(_conformed(c).isNull(), F.lit(c)) for c in REQUIRED])
    valid = versions.where(absent == "").distinct().select(*[_conformed(c) for c in ORDER_COLUMNS])
    return valid, versions.where(absent != "").distinct().select(*ORDER_COLUMNS, absent.alias("missing"))


# DuckDB statement of the valid versions.
CONFORM_ORDERS_SQL = """
SELECT * FROM (
    SELECT id,
           NULLIF(UPPER(TRIM(external_id, E' \\t\\r\\n')), '') AS external_id,
           date,
           NULLIF(LOWER(TRIM(channel, E' \\t\\r\\n')), '') AS channel,
           seller_id,
           NULLIF(LOWER(TRIM(status, E' \\t\\r\\n')), '') AS status,
           updated_at, delivered_at
    FROM (SELECT DISTINCT * FROM order_versions)
)
WHERE id IS NOT NULL AND external_id IS NOT NULL AND date IS NOT NULL
  AND channel IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
"""
