"""Skew-aware lookups of a large event table against unique-keyed maps.

One song, one user placeholder or a flood of null references can hold a large share
of all events. A plain shuffle join sends every row of such a key, and every null
key, to one reducer. ``lookup_join`` avoids that in a single pass:

* keys whose row count reaches ``min_share`` of the input are *hot*. At most
  1 / min_share keys can qualify, so their map rows (the map is unique on its key)
  form a table of proven size, which is broadcast;
* hot and null-key rows get a non-zero spread value. The shuffle join matches on
  (key, spread) and map rows carry spread 0, so those rows never match there and
  are scattered over all reducers instead of piling onto one.

The hot list comes from one pass that keeps a bounded number of candidates for each
column and moves no rows.

``paired_lookup`` does the same for two maps at once and moves the event rows only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.01
DEFAULT_SPREAD = 64


def hot_keys(df: DataFrame, cols: list[str], min_share: float = DEFAULT_MIN_SHARE
             ) -> dict[str, list]:
    """Values holding at least ``min_share`` of the rows, per column, as text (nulls excluded).

    Counts are estimates, so a value close to the limit may be missed or added; at most
    1 / min_share values are listed for a column.
    """
    if not cols:
        return {}
    limit = int(1 / min_share)
    found = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.expr(f"approx_top_k({c}, {limit}, {100 * limit})").alias(c) for c in cols]).first()
    enough = max(2, min_share * found["_rows"])
    return {c: [str(item) for item, n in found[c] or [] if item is not None and n >= enough]
            for c in cols}


def lookup_join(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str,
                hot: list | None = None, spread: int = DEFAULT_SPREAD,
                spread_seed: str | None = None) -> DataFrame:
    """Left join ``big`` to ``lookup`` (unique on ``lookup_key``), skew-safe.

    Returns ``big``'s columns plus the lookup's other columns (null when unmatched).
    ``hot`` lists hot values of ``big_key`` as strings (see ``hot_keys``).
    """
    value_cols = [c for c in lookup.columns if c != lookup_key]
    key_type = dict(big.dtypes)[big_key]
    hot = [h for h in (hot or []) if h is not None]
    seed_col = (F.col(spread_seed) if spread_seed
                else F.xxhash64(*[F.col(c) for c in big.columns]))
    is_hot = F.col(big_key).cast("string").isin(hot) if hot else F.lit(False)
    spread_val = F.when(F.col(big_key).isNull() | is_hot,
                        F.pmod(F.xxhash64(seed_col), F.lit(spread)) + 1).otherwise(0)
    tagged = big.withColumn("_spread", spread_val.cast("int"))

    hot_part = None
    if hot:
        hot_part = (lookup.where(F.col(lookup_key).cast("string").isin(hot))
                          .select(F.col(lookup_key).cast(key_type).alias("_hk"),
                                  *[F.col(c).alias(f"_h_{c}") for c in value_cols]))
        tagged = tagged.join(F.broadcast(hot_part), tagged[big_key] == F.col("_hk"), "left")

    # Always 0, but computed: a constant would be folded into a filter, and rows would be dealt
    # by the key alone.
    no_spread = F.pmod(F.hash(lookup_key), F.lit(1))
    cold = lookup.select(F.col(lookup_key).cast(key_type).alias("_ck"), no_spread.alias("_cs"),
                         *[F.col(c).alias(f"_c_{c}") for c in value_cols])
    joined = tagged.join(cold, (tagged[big_key] == F.col("_ck")) &
                         (tagged["_spread"] == F.col("_cs")), "left")
    out_cols = [F.col(c) for c in big.columns]
    for c in value_cols:
        if hot:
            out_cols.append(F.coalesce(F.col(f"_h_{c}"), F.col(f"_c_{c}")).alias(c))
        else:
            out_cols.append(F.col(f"_c_{c}").alias(c))
    return joined.select(*out_cols)


def paired_lookup(big: DataFrame, large: tuple, small: tuple, spread_seed: str) -> DataFrame:
    """Left join ``big`` to two lookups, skew-safe, while its rows move between tasks only once.

    The tasks form a grid. A row goes to the line given by its key into the first lookup and the
    column given by its key into the second; each lookup row is copied to all tasks of its line or
    column. As there are more lines than columns, the larger lookup comes first. Rows with a hot or
    null key are spread by ``spread_seed``, and lookup rows of hot keys are copied to every task.

    ``large`` and ``small`` are each (lookup, its key, the key in ``big``, hot keys as columns).
    Returns ``big``'s columns plus the other columns of both lookups (null when unmatched).
    """
    tasks = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, round((tasks / 4) ** 0.5))
    lines = tasks // columns
    # Of each lookup: its lines or columns, the step from one to the next, and the same crosswise.
    grid = [(*large, lines, columns, columns, 1), (*small, columns, 1, lines, columns)]

    def place(key, n):
        return F.pmod(F.xxhash64(F.lit(n), key), F.lit(n)).cast("int")

    task = F.lit(0)
    for _, _, big_key, hot, n, step, _, _ in grid:
        key = F.col(big_key)
        task += step * F.when(key.isNull() | key.isin(hot), place(F.col(spread_seed), n)).otherwise(
            place(key, n))
    joined = big.withColumn("_task", task).repartitionById(tasks, "_task")
    for lookup, lookup_key, big_key, hot, n, step, copies, copy_step in grid:
        key = F.col("_key")
        first = step * place(key, n)
        everywhere = F.sequence(F.lit(0), F.lit(lines * columns - 1))
        targets = F.when(key.isin(hot), everywhere).otherwise(
            F.sequence(first, first + (copies - 1) * copy_step, F.lit(copy_step)))
        rows = lookup.select(
            F.col(lookup_key).cast(big.schema[big_key].dataType).alias("_key"),
            *[F.col(c).alias(c) for c in lookup.columns if c != lookup_key]).where(
            key.isNotNull()).withColumn("_copy", F.explode(targets)).repartitionById(tasks, "_copy")
        # The key comes first, because it tells the rows of a task apart when they are sorted.
        joined = joined.join(rows, (F.col(big_key) == key) & (F.col("_task") == F.col("_copy")),
                             "left").drop("_copy", "_key")
    return joined.drop("_task")
