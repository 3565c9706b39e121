"""Exact near-duplicate join on word shingles, in the metric space of Jaccard distances.

Two texts are linked when their shingle sets have a Jaccard similarity of 0.8 or more, that is a
distance of at most 0.2. Regions gather the texts that can be that close:

* Unrelated texts lie at distance 1 from one another and from any text taken as a pivot, so the
  first pivots are single shingles. A text lies nearest to its own shingles. It goes into the
  regions of those that come first in one global order, as many as it takes for linked texts to
  meet. A text that shares too few of them with any other is linked to none and leaves here.
* A region is named by its smallest text, so texts that share many shingles share one region.
* Texts that crowd together only because of a much repeated passage are dealt out once more, with
  the shingles of such passages last.
* Most texts of a region are not close enough. A bitmap of a thirtieth of a set's size bounds the
  distance from below, so only sets that can be linked travel to their region as a whole.
* Within a region texts are pivots. Texts within 0.2 of the pivot are linked to it. By the
  triangle inequality only texts beyond that, and texts at most 0.2 nearer than those, can have
  links that are still unknown; they form a smaller region, which is joined in the same way.

Only links that join groups are reported, so thousands of copies never become millions of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.components import component_roots
from cadenza.llm.exact_dedup import frequent_hashes
from cadenza.llm.staging import BROADCAST_ROWS, prepare_python, without_rows, worker_table, written
from cadenza.operators.joins import hot_keys, lookup_join

WIDTH = 5
PERCENT = 80

# Texts compared within one task at once. Larger regions are first thinned out by a pivot each
# round, and what is left after these rounds is compared block by block.
REGION_ROWS = 1_000
PIVOT_ROUNDS = 3

# A shingle is hot when it holds this share of the region entries, about 0.5 % of all texts.
HOT_SHARE = 1 / 20_000
TRACKED = 131_072


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; of all its words if they are fewer."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    count = len(words) - span + 1
    mixed = np.full(count, span, np.uint64)
    for at in range(span):
        mixed = (mixed ^ hashes[at:at + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def least_overlap(size, percent: int):
    """Shingles that a set of ``size`` has in common with any set it is linked to, at least."""
    return (size * percent + 99) // 100


def parity_bits(values: np.ndarray) -> np.ndarray:
    """A bit for each remainder of the hashes, set where an odd number of them leave it.

    Sets differ in at least as many shingles as their bits do. There are twice as many bits as
    shingles or more, always a power of two.
    """
    length = max(64, 1 << (2 * len(values) - 1).bit_length())
    return np.packbits(np.bincount(values & (length - 1), minlength=length).astype(np.uint8) & 1)


def sketch_column(text: Column, width: int, percent: int) -> Column:
    """Set size, signature and parity bits of the whole set, and its first shingles in hash order.

    Of the first n - overlap + 1 + n / 20 shingles, linked texts share at least 1 + n / 20, with
    the smaller of their sizes as n.
    """
    @F.arrow_udf("n long, signature binary, bits binary, first array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        worker_table.cache_clear()  # an earlier operator's, which is not needed any more
        sizes, signatures, bits, firsts = [], [], [], []
        for text in texts.to_pylist():
            found = shingles(text, width)
            n = len(found)
            sizes.append(n)
            signatures.append(xxhash.xxh3_128_digest(found.tobytes()))
            bits.append(parity_bits(found).tobytes())
            firsts.append(found[:first_length(n, percent)])
        ends = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
        values = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()),
             pa.array(bits, pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))],
            ["n", "signature", "bits", "first"])

    return sketch(text.cast("binary"))


def set_column(text: Column, width: int) -> Column:
    """The whole shingle set, as 64-bit numbers in order, and its signature."""
    @F.arrow_udf("signature binary, shingles binary")
    def whole(texts: pa.Array) -> pa.Array:
        sets = [shingles(text, width).tobytes() for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())],
            ["signature", "shingles"])

    return whole.asNondeterministic()(text.cast("binary"))


def first_length(size: int, percent: int) -> int:
    """How many of a set's first shingles name its regions."""
    return size - least_overlap(size, percent) + 1 + size // 20


def rare_first_column(text: Column, width: int, common: np.ndarray, percent: int) -> Column:
    """Like ``sketch_column``, with the shingles in the sorted array ``common`` last; no bits."""
    @F.arrow_udf("signature binary, n long, first array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        signatures, sizes, firsts = [], [], []
        for text in texts.to_pylist():
            values = shingles(text, width)
            is_common = np.isin(values, common)
            ordered = np.concatenate([values[~is_common], values[is_common]])
            signatures.append(xxhash.xxh3_128_digest(values.tobytes()))
            sizes.append(len(values))
            firsts.append(ordered[:first_length(len(values), percent)])
        return pa.StructArray.from_arrays(
            [pa.array(signatures, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(firsts, pa.list_(pa.int64()))], ["signature", "n", "first"])

    return sketch.asNondeterministic()(text.cast("binary"))


def frequent_shingles(sketches: DataFrame) -> DataFrame:
    """Shingles that may hold ``HOT_SHARE`` of the entries: 20,000 at most."""
    entries = sketches.select(F.explode("first").alias("hash"))
    return written(frequent_hashes(entries, HOT_SHARE, TRACKED), "hot-shingles")


def shared_regions(sketches: DataFrame, frequent: DataFrame, percent: int) -> DataFrame:
    """(region, node) for every text that may be linked, in the regions where it must be.

    Linked texts share ``needed`` shingles or more here. If each leaves the regions in which it
    has fewest, with less than half of ``needed`` in all, they still meet in one.
    """
    entries = sketches.select("node", "n", F.explode("first").alias("hash"))
    hot = F.broadcast(frequent)
    same = Window.partitionBy("hash")
    cold = entries.join(hot, "hash", "left_anti").select(
        "node", "n", F.min("node").over(same).alias("region"), F.max("node").over(same).alias("top"))
    hot_entries = entries.join(hot, "hash", "left_semi")
    spread = hot_entries.groupBy("hash").agg(F.min("node").alias("region"),
                                             F.max("node").alias("top"))
    entries = cold.unionByName(hot_entries.join(F.broadcast(spread), "hash").drop("hash"))
    shared = entries.where(F.col("region") != F.col("top")).groupBy("node", "n", "region").count()
    needed = F.floor(F.floor((F.col("n") * percent + 99) / 100) / 20) + 1
    own = Window.partitionBy("node")
    upto = own.orderBy("count", "region").rowsBetween(Window.unboundedPreceding, 0)
    ranked = shared.withColumn("all", F.sum("count").over(own)).withColumn(
        "upto", F.sum("count").over(upto))
    return ranked.where((F.col("all") >= needed) & (F.col("upto") > F.floor((needed - 1) / 2))
                        ).select("node", "region")


def region_members(regions: DataFrame) -> DataFrame:
    """The rows of all regions that hold two texts or more, with the region's ``count``."""
    regions = written(regions, "regions")
    sizes = regions.groupBy("region").count().where(F.col("count") > 1)
    counted = lookup_join(regions, sizes, "region", "region", hot_keys(regions, ["region"])["region"])
    return written(counted.where(F.col("count").isNotNull()), "members")


def possible_groups(nodes: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int
                    ) -> np.ndarray:
    """For each text the smallest one that a chain of possible links reaches.

    Linked texts differ in (100 - percent) / (100 + percent) of their summed sizes at most.
    """
    order = np.lexsort((nodes, sizes))
    ordered, lengths = sizes[order], np.array([len(bits[at]) for at in order])
    group = nodes[order]
    for length in np.unique(lengths):
        first, end = np.searchsorted(lengths, [length, length + 1])
        last = np.searchsorted(ordered, ordered[end - 1] * 100 // percent, "right")
        rows = np.zeros((last - first, length), np.uint8)
        for row, at in zip(rows, order[first:last]):
            # Halves laid over each other give the bits for half as many remainders.
            row[:] = np.bitwise_xor.reduce(np.frombuffer(bits[at], np.uint8).reshape(-1, length))
        for at in range(first, end):
            upto = np.searchsorted(ordered, ordered[at] * 100 // percent, "right")
            if upto <= at + 1:
                continue
            apart = np.bitwise_count(rows[at - first + 1:upto - first] ^ rows[at - first]).sum(
                axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (ordered[at + 1:upto] + ordered[at]) * (100 - percent)
            if near.any():
                joined = np.append(group[at + 1:upto][near], group[at])
                group[np.isin(group, joined)] = joined.min()
    result = np.empty_like(group)
    result[order] = group
    return result


def possible_links(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(region, node) for the texts of regions that can be linked to another one there.

    The new regions are named by their smallest text, so that those found twice are one.
    """
    def close(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        groups = possible_groups(nodes, table["n"].to_numpy(), table["bits"].to_pylist(), percent)
        names, at, counts = np.unique(groups, return_inverse=True, return_counts=True)
        shared = counts[at] > 1
        return pa.table({"region": groups[shared], "node": nodes[shared]})

    return members.select("region", "node").join(
        sketches.select("node", "n", "bits"), "node").groupBy("region").applyInArrow(
        close, "region long, node long").distinct()


def overlaps(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pivot: int) -> np.ndarray:
    """Size of the intersection of set ``pivot`` with each set.

    ``codes`` holds all sets one after another, their shingles numbered from 0.
    """
    own = np.zeros(codes.max() + 1, np.int64)
    own[codes[starts[pivot]:starts[pivot] + sizes[pivot]]] = 1
    return np.add.reduceat(own[codes], starts)


def unresolved(similarity: np.ndarray, linked: np.ndarray, percent: int) -> np.ndarray:
    """Which texts may have unknown links, given their similarity to a pivot."""
    if linked.all():
        return np.zeros(len(linked), bool)
    reach = 1 - percent / 100
    return ~linked | (similarity <= similarity[~linked].max() + reach + 1e-9)


def region_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the texts of a region, found pivot by pivot; fewer than it has texts."""
    links, left = [], np.arange(len(nodes))
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group = np.arange(len(nodes))
    while len(np.unique(group[left])) > 1:
        pivot, left = left[0], left[1:]
        common = overlaps(codes, starts, sizes, pivot)[left]
        union = sizes[pivot] + sizes[left] - common
        linked = 100 * common >= percent * union
        joined, first = np.unique(group[left[linked]], return_index=True)
        links += [(int(nodes[i]), int(nodes[pivot]))
                  for i in left[linked][first[joined != group[pivot]]]]
        group[np.isin(group, joined)] = group[pivot]
        open_ = unresolved(common / union, linked, percent)
        left = np.concatenate([left[open_ & ~linked], left[open_ & linked]])
    return links


def joined_regions(members: DataFrame, sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links within each region of ``REGION_ROWS`` texts or fewer."""
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        found = region_links(rows["node"].to_numpy(),
                             [np.frombuffer(s, np.int64) for s in rows["shingles"]], percent)
        return pd.DataFrame(found, columns=["node", "other"], dtype="int64")

    return members.join(sets, "node").groupBy(*keys).applyInPandas(solve, "node long, other long")


def thinned(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare every text of a large region with one pivot; the links, and who is left."""
    @F.arrow_udf("long")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64),
                                            assume_unique=True))
                         for a, b in zip(left.to_pylist(), right.to_pylist())], pa.int64())

    pivots = members.groupBy("region").agg(F.min(F.struct("turn", "node")).alias("pivot")).select(
        "region", F.col("pivot.node").alias("pivot"))
    pivots = pivots.join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("own")),
                         "pivot")
    pairs = members.join(sets, "node").join(pivots, "region").where(F.col("node") != F.col("pivot"))
    size = (F.octet_length("shingles") + F.octet_length("own")) / 8
    compared = written(pairs.select("region", "node", "pivot", size.alias("sizes"),
                                    common("shingles", "own").alias("common"))
                       .withColumn("similarity", F.col("common") / (F.col("sizes") - F.col("common")))
                       .withColumn("linked", 100 * F.col("common")
                                   >= percent * (F.col("sizes") - F.col("common"))), "compared")
    far = compared.where(~F.col("linked")).groupBy("region").agg(F.max("similarity").alias("most"))
    left = compared.join(far, "region").where(
        ~F.col("linked") | (F.col("similarity") <= F.col("most") + 1 - percent / 100 + 1e-9))
    return (compared.where("linked").select("node", F.col("pivot").alias("other")),
            left.select("region", "node", F.col("linked").cast("int").alias("turn")))


def large_region_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within regions of any size, without ever holding one in a single task."""
    members, found = members.withColumn("turn", F.lit(0)), None
    for _ in range(PIVOT_ROUNDS):
        links, left = thinned(members, sets, percent)
        found = links if found is None else found.union(links)
        members = written(left, "region-rest")
        if members.isEmpty():
            return found
    return found.union(joined_regions(block_pairs(members), sets, ["region", "pair"], percent))


def block_pairs(members: DataFrame) -> DataFrame:
    """Deal what is left of large regions into pairs of blocks that fit one task.

    Texts with ``turn`` 1 are linked to the last pivot and so to each other. They only have to
    meet the others, which are few: each of the others' blocks meets every block.
    """
    is_far = F.col("turn") == 0
    half = REGION_ROWS / 2
    blocks = members.groupBy("region").agg(
        F.ceil(F.count_if(is_far) / half).alias("far"), F.ceil(F.count_if(~is_far) / half).alias("near"))
    own = F.pmod(F.xxhash64("node"), F.when(is_far, F.col("far")).otherwise(F.col("near")))
    placed = members.join(blocks, "region").withColumn("own", own)

    def pair(one: Column, other: Column, near: bool) -> Column:
        return F.struct(one.alias("one"), other.alias("other"), F.lit(near).alias("near"))

    each_far = F.sequence(F.lit(0).cast("long"), F.col("far") - 1)
    each_near = F.filter(F.sequence(F.lit(0).cast("long"), F.col("near")), lambda n: n < F.col("near"))
    far_pairs = F.concat(
        F.transform(each_far, lambda n: pair(F.least("own", n), F.greatest("own", n), False)),
        F.transform(each_near, lambda n: pair(F.col("own"), n, True)))
    near_pairs = F.transform(each_far, lambda n: pair(n, F.col("own"), True))
    return placed.select("region", "node", F.explode(
        F.when(is_far, far_pairs).otherwise(near_pairs)).alias("pair"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` its ``n_shingles`` and ``component_id``, the smallest id that a
    chain of links reaches.

    Shingles are ``width`` consecutive words, split at ASCII blanks, with A to Z lower-cased. A
    text of fewer words is one shingle; a null or blank text has none and is linked with nothing.
    Rows that repeat an id are rows of their own; columns other than the id and the text are
    ignored.
    """
    prepare_python(docs.sparkSession)
    sketches = written(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("node"),
        sketch_column(F.col(text_col), width, percent).alias("s")).select("id", "node", "s.*"),
        "sketches")
    filled = sketches.where(F.col("n") > 0)
    groups = written(filled.groupBy("signature").agg(
        F.min("node").alias("node"), F.min("id").alias("least"), F.count("*").alias("rows"),
        F.min(F.struct("node", "id"))["id"].alias("node_id")), "sets")
    copies = filled.select("node", "signature").join(
        groups.where(F.col("rows") > 1).select("signature", F.col("node").alias("first_node")),
        "signature").where(F.col("node") != F.col("first_node"))
    distinct = without_rows(filled, copies, ["node"])
    frequent = frequent_shingles(distinct)
    members = region_members(shared_regions(distinct, frequent, percent))

    def read_again(nodes: DataFrame, digest: Column, name: str) -> DataFrame:
        """``digest``, which has a signature, of the texts that ``nodes`` lists.

        It must not be deterministic: Spark would test its signature for null on all texts first.
        """
        wanted = written(groups.select("signature", "node", "node_id").join(
            nodes.select("node").distinct(), "node"), "open-texts")
        few = wanted.count() <= BROADCAST_ROWS
        side = F.broadcast if few else (lambda table: table.hint("shuffle_hash"))
        ids = side(wanted.select(F.col("node_id").alias("id")).distinct())
        texts = docs.join(ids, docs[id_col].eqNullSafe(ids["id"]), "left_semi").select(
            digest.alias("s")).select("s.*")
        return written(texts.join(side(wanted.select("signature", "node")), "signature")
                       .drop("signature"), name)

    is_large = F.col("count") > REGION_ROWS
    close = possible_links(members.where(~is_large), distinct, percent)
    crowded = members.where(is_large)
    if not crowded.isEmpty():
        # These texts met in a passage that very many share. Order that passage last.
        common = np.sort(np.array([r["hash"] for r in frequent.collect()], np.int64))
        again = read_again(crowded, rare_first_column(F.col(text_col), width, common, percent),
                           "rare-first")
        members = region_members(shared_regions(again, frequent_shingles(again), percent))
        close = close.union(possible_links(members.where(~is_large), distinct, percent)).union(
            members.where(is_large).select("region", "node")).distinct()
    members = region_members(close)
    sets = read_again(members, set_column(F.col(text_col), width), "shingle-sets")
    links = joined_regions(members.where(~is_large), sets, ["region"], percent)
    large = members.where(is_large).select("region", "node")
    if not large.isEmpty():
        links = links.union(large_region_links(large, sets, percent))
    roots = component_roots(links)

    joined = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "root").select("signature", "component_id")
    return sketches.select("id", "n", "signature").join(named, "signature", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group that ``near_duplicates`` finds.

    Rows that repeat an id stay or go together.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col).groupBy(id_col).agg(
        F.max(F.col(id_col).eqNullSafe(F.col("component_id"))).alias("stays"))
    return without_rows(docs, found.where(~F.col("stays")), [id_col])
