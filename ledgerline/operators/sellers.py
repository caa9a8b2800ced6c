"""Seller dimension: refresh from the feed, name history, name collisions, misspelt names, identity groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import asof, history
from ledgerline.operators.export import keep_first
from ledgerline.sources import storage


def refresh_sellers(stored: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Latest fed name per restated id; other ids keep their distinct stored rows."""
    latest = keep_first(
        feed_rows,
        ["id"],
        [F.col("received_at").desc(), F.col("file_name").desc(), F.col("line_no").desc()],
    ).select("id", "name")
    kept = stored.distinct().join(latest.select("id"), "id", "left_anti").select("id", "name")
    return kept.unionByName(latest)


def seller_history(feed_rows: DataFrame) -> DataFrame:
    """One row per period during which a seller name held, from the fed seller rows.

    Rows of an id are ordered by (received_at, file_name, line_no);
    consecutive rows with the same name form one period. Previous names and
    next period starts come from :func:`neighbour`, which splits a seller id
    with very many rows across tasks instead of holding it in one window.
    """
    order = ["received_at", "file_name", "line_no"]
    rows = feed_rows.select("id", "name", *order)
    with_prev = history.neighbour(rows, "id", order, "name", "previous")
    starts = with_prev.where(
        F.col("_neighbour").isNull() | (F.col("_neighbour") != F.col("name"))
    ).drop("_neighbour")
    with_next = history.neighbour(starts, "id", order, "received_at", "next")
    return with_next.select(
        "id",
        "name",
        F.col("received_at").alias("valid_from"),
        F.col("_neighbour").alias("valid_to"),
        F.col("_neighbour").isNull().alias("is_current"),
    )


def seller_name_at_order(versions: DataFrame, sellers: DataFrame, periods: DataFrame) -> DataFrame:
    """Each order version once, with its seller's name at the order time and whether that differs from today's.

    ``periods`` is a :func:`seller_history`. Before a seller's first period, and for sellers without one, the stored name
    counts; of several, the first. Versions without a seller or a date have no name.
    """
    rows = versions.distinct().select("id", "date", "seller_id")
    # Periods follow each other without gaps. Of those that begin together only the last has any length.
    lasting = periods.where("valid_to is null or valid_to > valid_from").select(F.col("id").alias("seller_id"), "valid_from", "name")
    named = asof.value_at(rows, "seller_id", "date", lasting, "valid_from", "name")
    stored = sellers.groupBy("id").agg(F.min("name").alias("stored"))
    current = periods.where("is_current").select("id", F.struct("name").alias("current"))
    known = stored.join(current, "id", "full").withColumnRenamed("id", "_seller")
    found = named.join(known, F.col("seller_id") == F.col("_seller"), "left")
    name = F.when(F.col("name").isNotNull(), F.col("name.name")).when(F.col("date").isNotNull(), F.col("stored"))
    found = found.select("id", "date", "seller_id", name.alias("seller"), "current")
    changed = F.col("seller").isNotNull() & F.col("current").isNotNull() & ~F.col("current.name").eqNullSafe(F.col("seller"))
    return found.select("id", "date", "seller_id", "seller", changed.alias("renamed"))


def name_key(name: str = "name"):
    """Name with outer white space removed, inner runs collapsed, lower-cased."""
    trimmed = F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def seller_name_collisions(sellers: DataFrame) -> DataFrame:
    """Normalised names shared by two or more distinct seller ids."""
    keyed = sellers.where(F.col("name").isNotNull() & F.col("id").isNotNull()).withColumn(
        "name_key", name_key()
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.sort_array(F.collect_set("id")).alias("seller_ids"),
            F.countDistinct("name").alias("variants"),
        )
        .where(F.size("seller_ids") >= 2)
    )


# From this length on, two names may differ by two typing errors; shorter ones by one.
TWO_ERRORS_FROM = 8
# Longer names are looked up by thirds, as the ways to delete two characters grow with the square of the length.
LONG_NAME = 60

# Hashes of a name without any two of its characters. The two positions behind its end stand for deleting nothing,
# so the name itself and those without one character are among them. Short names keep one position there.
_SHORTENED = f"""
array_distinct(flatten(transform(sequence(1, length(name) + 1), i ->
    transform(sequence(if(length(name) < {TWO_ERRORS_FROM}, greatest(i, length(name)), i) + 1, length(name) + 2), j ->
        xxhash64(concat(substring(name, 1, i - 1), substring(name, i + 1, j - i - 1), substring(name, j + 1)))))))
"""
# Hashes of a long name's thirds, each with the name's length and the third's number.
_THIRDS = """
transform(sequence(0, 2), k -> xxhash64(length(name), k, substring(name, k * (length(name) div 3) + 1, (length(name) div 3))))
"""
# The same for all names of this length or up to two characters less that may have a third in common with this one.
_THIRDS_NEARBY = """
array_distinct(flatten(flatten(transform(sequence(length(name) - 2, length(name)), n -> transform(sequence(0, 2), k ->
    transform(sequence(greatest(k * (n div 3) - 2, 0), k * (n div 3) + 2), at ->
        xxhash64(n, k, substring(name, at + 1, (n div 3)))))))))
"""


def misspelt_seller_names(sellers: DataFrame) -> DataFrame:
    """Pairs of normalised seller names that one typing error tells apart, or two if both have 8 characters or more.

    Two names that are at most two insertions, deletions or replacements apart become equal when up to two characters
    are deleted from each. So names meet only where such shortened forms are equal, and the distance is then checked.
    Of names over 60 characters, one third must have stayed intact instead. Names that are null or blank are left out.
    """
    named = sellers.select("id", name_key().alias("name")).where("name != ''").groupBy("name").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    names = named.select("name")

    def keyed(rows: DataFrame, keys: str, name: str) -> DataFrame:
        return rows.select(F.explode(F.expr(keys)).alias("key"), F.col("name").alias(name))

    usual, long = names.where(F.length("name") <= LONG_NAME + 2), names.where(F.length("name") > LONG_NAME)
    edits = F.levenshtein("a", "b", 2)
    both_long = F.least(F.length("a"), F.length("b")) >= TWO_ERRORS_FROM
    near = (F.col("a") != F.col("b")) & ((edits == 1) | (edits == 2) & both_long)
    found = keyed(usual, _SHORTENED, "a").join(keyed(usual, _SHORTENED, "b"), "key").where(F.col("a") < F.col("b")).where(near)
    found = found.unionByName(keyed(long, _THIRDS, "a").join(keyed(long, _THIRDS_NEARBY, "b"), "key").where(near))
    pairs = found.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b")).distinct()
    pairs = pairs.join(named.select(F.col("name").alias("name_a"), F.col("ids").alias("ids_a")), "name_a")
    pairs = pairs.join(named.select(F.col("name").alias("name_b"), F.col("ids").alias("ids_b")), "name_b")
    return pairs.select("name_a", "name_b", F.levenshtein("name_a", "name_b").alias("edits"), "ids_a", "ids_b")


def seller_identity_groups(sellers: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Connected groups of seller ids linked by a shared normalised name.

    Label propagation over the bipartite id-name graph: every id starts with
    its own id as label; each round a name takes the smallest label of its
    ids, each id the smallest label of its names, and then the label of its
    label (pointer jumping, so chains shorten geometrically), until no label
    changes. Labels are always ids of the same group, so the result is the
    smallest id of each group. Lineage is cut with ``checkpoint()`` every few
    rounds so long chains stay cheap to plan.
    """
    ids = sellers.where(F.col("id").isNotNull()).select("id").distinct()
    edges = (
        sellers.where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .select("id", name_key().alias("name_key"))
        .distinct()
    )
    storage.ensure_checkpoint_dir(sellers.sparkSession)
    labels = ids.withColumn("label", F.col("id"))
    rounds = 0
    while True:
        by_name = edges.join(labels, "id").groupBy("name_key").agg(F.min("label").alias("nl"))
        via_names = edges.join(by_name, "name_key").groupBy("id").agg(F.min("nl").alias("nl"))
        stepped = labels.join(via_names, "id", "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        # Pointer jumping: take the label of the label, which halves chain lengths.
        hop = stepped.select(F.col("id").alias("_via"), F.col("label").alias("_hop"))
        new = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "id", F.least("label", F.coalesce("_hop", "label")).alias("label")
        )
        rounds += 1
        if rounds % checkpoint_every == 0:
            new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("group_id"), "group_size"
    )
