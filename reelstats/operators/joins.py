"""Joins between rating facts and catalog entries.

Two cases matter at scale. A ranked list of k ids is joined to the catalog by
broadcasting the k rows, whose size the limit bounds. A join of individual
rating rows to catalog rows meets the hot movie (a tenth of all rows or more):
:func:`skew_safe_join` broadcasts the catalog only after measuring it, and
otherwise splits each hot key over several tasks: by adaptive execution's
skew-join handling when it is on, or by explicit salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Broadcast a dimension side only when it measures at most this many bytes of text.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# A key is hot when it holds more than this share of the fact rows.
HOT_KEY_SHARE = 0.001
# Number of tasks a hot key is spread over.
SALT_BUCKETS = 64


def attach_catalog(top: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Inner join of a limited list of ids to every catalog row with that id.

    ``top`` must be bounded by a limit; it is the side that is broadcast.
    """
    return F.broadcast(top).join(movies, key, "inner")


def ids_with(df: DataFrame, key: str = "movie_id") -> DataFrame:
    """The distinct ``key`` values of ``df``, reduced map-side before any shuffle."""
    return df.select(key).distinct()


def estimated_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and total bytes: those of texts, those of arrays and structs as JSON, and 8 per other column."""
    sizes = [F.count(F.lit(1)).alias("rows")]
    width = 0
    string_lengths = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            string_lengths.append(F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            string_lengths.append(F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(f.name)))), F.lit(0)))
        else:
            width += 8
    row = df.agg(*sizes, *[c.alias(f"s{i}") for i, c in enumerate(string_lengths)]).first()
    total = row["rows"] * width + sum(row[f"s{i}"] for i in range(len(string_lengths)))
    return row["rows"], int(total)


def hot_keys(facts: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding more than ``share`` of the fact rows, of which there are fewer than 1 / ``share``.

    Counting uses partial aggregation and is done once: the per-key counts (one
    row per key) are checkpointed, then give both the total and the largest
    counts, which are all that reaches the driver.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    top = counts.where(F.col(key).isNotNull() & (F.col("_n") > total * share)).collect()
    return [r[key] for r in top]


def runtime_skew_handling(spark) -> bool:
    """Whether adaptive execution will split skewed join partitions at run time."""
    conf = spark.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def skew_safe_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    salt_buckets: int = SALT_BUCKETS,
    salt: bool | None = None,
) -> DataFrame:
    """Equi-join (``inner``, ``left`` or ``left_anti``) of a large fact table to a dimension table on ``key``.

    When the measured dimension fits under ``broadcast_limit_bytes`` it is
    broadcast and the facts never shuffle. Otherwise the hot keys must be
    split. With ``salt`` None this is left to adaptive execution when it is on
    (it splits an oversized join partition from the shuffle's own statistics,
    with no extra pass over the facts), and the facts stream past the dimension's
    rows unsorted, as sorting a hot key's rows would take memory in proportion to
    them; with ``salt`` True, or when adaptive
    skew handling is off, the keys holding a large share of the facts are
    found, their fact rows are spread over ``salt_buckets`` salts by a hash of
    the row and its position, and their dimension rows are copied once per
    salt; all other keys join on salt 0.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"how must be 'inner', 'left' or 'left_anti', not {how!r}")
    _, size = estimated_bytes(dims)
    if size <= broadcast_limit_bytes:
        return facts.join(F.broadcast(dims), key, how)
    if salt is None:
        salt = not runtime_skew_handling(facts.sparkSession)
    if not salt:
        # Adaptive execution only splits joins whose sides are both shuffled for
        # the join itself, which an aggregate keyed alike would not be.
        return facts.join(dims.checkpoint().hint("shuffle_hash"), key, how)
    hot = hot_keys(facts, key)
    if not hot:
        return facts.join(dims, key, how)
    is_hot = F.col(key).isin(hot)
    # The row's position joins the hash so that identical rows of a hot key
    # (repeated submissions) are spread too.
    spread = F.xxhash64(*facts.columns, F.monotonically_increasing_id())
    salted_facts = facts.withColumn("_salt", F.when(is_hot, F.pmod(spread, F.lit(salt_buckets))).otherwise(0))
    salted_dims = dims.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted_facts.join(salted_dims, [key, "_salt"], how).drop("_salt")
