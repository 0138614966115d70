"""Exact similarity join of documents on word shingles, in a metric space.

Documents link when the Jaccard similarity of their sets of five-word shingles
is 0.8 or more.  One minus that similarity is a metric, which the join uses:

1. Regions.  Linked sets share one of their few first shingles in any common
   order (a fifth of the set), so all documents with such a shingle in common
   form a region.  Very common shingles come last in the order.
2. Pivots.  In each region every document is compared with the pivots only.
   Documents linked to one pivot are one component and need no comparison.
   The first pivot is the most central document, the one with the fewest rare
   shingles, so that a group of near copies is mostly settled by it.
3. Windows.  By the triangle inequality two documents can link only if their
   distances to a pivot differ by 0.2 at most.  A region that still holds
   several components is joined again with its next pivots, within these
   windows, until none does.

Equal sets are one node, so copies cost nothing.  Before sets are compared,
their counts in 128 hash ranges give an upper bound of the similarity.

Odd rows: texts without words, null ones included, have an empty set and link
with nothing; shorter texts than a shingle are one shingle; a null id takes part
but never names a component unless it is alone; repeated rows link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintage.sources.tables import job_folder

SHINGLE = 5
PERCENT = 80
COMMON_SHINGLES = 300_000
RANGES = 128
BROADCAST_IDS = 1_000_000
PIVOT_GROWTH = 8

CACHED_WORDS = 100_000
TEXTS_AT_ONCE = 1_000

_word_ids: dict[bytes, int] = {}


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that only the sets of a part are in memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def written(df: DataFrame) -> DataFrame:
    """``df`` stored as Parquet in the shared folder and read again.

    Unlike a checkpoint it also forgets the plan, which would grow with every round.
    """
    folder = job_folder(df.sparkSession, "similar-documents")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shingle_ids(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit identifiers of the shingles of a text."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_word_ids) > CACHED_WORDS:
        _word_ids.clear()
    for word in set(words).difference(_word_ids):
        _word_ids[word] = xxhash.xxh64_intdigest(word)
    ids = np.fromiter(map(_word_ids.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(ids))
    mixed = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ ids[i:len(ids) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def first_shingles(ids: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """As many shingles as a linked set can't all lack: rare ones, then common ones by their rank."""
    wanted = len(ids) - -(-PERCENT * len(ids) // 100) + 1
    if len(common):
        at = np.minimum(np.searchsorted(common, ids), len(common) - 1)
        ids = ids[np.argsort(np.where(common[at] == ids, ranks[at], -1), kind="stable")]
    return ids[:wanted]


def range_counts(ids: np.ndarray) -> bytes:
    """How many shingles fall into each hash range, at most 255 counted as 255 and more."""
    return np.minimum(np.bincount((ids >> np.uint64(57)).astype(np.int64), minlength=RANGES), 255).astype(np.uint8).tobytes()


def _common_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents next to each other share, with their number."""
    for batch in _slices(batches):
        sets = [shingle_ids(text.as_py() or b"") for text in batch["bytes"]]
        ids, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
        often = counts >= 2
        yield pa.RecordBatch.from_arrays([pa.array(ids[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, ``COMMON_SHINGLES`` at most, and their ranks from the least common on.

    They only set the order of shingles, so the join is exact whichever they are.
    """
    counts = texts.select("bytes").mapInArrow(_common_rows, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    ids = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    return ids[order], (len(ids) - order).astype(np.int32)


def _described(common: np.ndarray, ranks: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            nodes, sizes, counts, firsts, met = [], [], [], [], set()
            for text in batch["bytes"]:
                ids = shingle_ids(text.as_py() or b"")
                node = xxhash.xxh64_intdigest(ids.tobytes()) - 2**63 if len(ids) else None
                nodes.append(node)
                sizes.append(len(ids))
                counts.append(range_counts(ids))
                firsts.append(None if node is None or node in met else first_shingles(ids, common, ranks).view(np.int64))
                met.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64()))], ["doc_id", "node", "n_shingles", "counts", "firsts"])

    return rows


def _most_in_common(left: pa.Array, right: pa.Array) -> pa.Array:
    """An upper bound of the size of each intersection."""
    rows = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_py(), np.uint8), np.frombuffer(b.as_py(), np.uint8)
        least = np.minimum(a, b)
        rows.append(2**40 if (least == 255).any() else int(least.sum()))
    return pa.array(rows, pa.int64())


def _in_common(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many shingles each two texts share."""
    rows = []
    for a, b in zip(left, right, strict=True):
        both = np.sort(np.concatenate([shingle_ids(a.as_py()), shingle_ids(b.as_py())]))
        rows.append(int(np.count_nonzero(both[1:] == both[:-1])))
    return pa.array(rows, pa.int64())


def connected(links: DataFrame) -> DataFrame:
    """The least node of each component of ``links`` (a, b), for all nodes that have one."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct().transform(written)
    least = F.least(F.min("b"), F.col("node")).alias("component")
    labels = both.groupBy(F.col("a").alias("node")).agg(least).transform(written)
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("near", "component").alias("lower"))
        ends = labels.select(F.col("node").alias("lower"), F.col("component").alias("end"))
        jumped = lower.join(ends, "lower").select("node", F.col("end").alias("component"),
                                                  (F.col("end") != F.col("component")).alias("moved")).transform(written)
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels


def texts_of(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts (node, bytes) of all nodes in ``pairs``, from one document each.

    Texts take far less room in a shuffle than the hashes of their shingles.
    The ids of these documents are sent to all tasks if they are few, so that
    only their texts move; beyond ``BROADCAST_IDS`` the texts are shuffled.
    """
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = ends.join(nodes, "node").select("doc_id", "node").transform(written)
    side = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    return texts.join(side, "doc_id").select("node", "bytes").transform(written)


def region_members(described: DataFrame) -> DataFrame:
    """The different sets of every region with several rows, each beside the region's first pivot.

    ``left`` counts the shingles of a set from the region's one on.  One shuffle by region serves to
    drop copies and lone sets and to choose the pivot.
    """
    by_node = Window.partitionBy("region").orderBy("node")
    central = Window.partitionBy("region").orderBy(F.desc("left"), "node")
    pivot = F.first(F.struct("node", "n_shingles", "left")).over(central)
    return (described.select("node", "n_shingles", F.posexplode("firsts").alias("place", "region"))
            .withColumn("before", F.lag("node").over(by_node)).withColumn("after", F.lead("node").over(by_node))
            .where(F.coalesce(F.col("before") != F.col("node"), F.col("after").isNotNull()))
            .select("region", "node", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("left"))
            .withColumn("pivot", pivot))


def linked_components(members: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The component of every node with a link, found region by region.

    ``members``: see ``region_members``; ``nodes``: node, doc_id, counts; ``texts``: doc_id, bytes.
    """
    bound = F.arrow_udf(_most_in_common, "bigint")
    overlap = F.arrow_udf(_in_common, "bigint")
    side = lambda df, name, *columns: df.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    sizes = F.col("n_shingles_a") + F.col("n_shingles_b")
    linked = lambda common: 100 * common >= PERCENT * (sizes - common)
    apart = lambda common: 1 - common / (sizes - common)
    # Distances to the region's first pivot lie between near and far.
    window = F.greatest(F.col("near_a") - F.col("far_b"), F.col("near_b") - F.col("far_a")) <= 1 - PERCENT / 100 + 1e-9

    rest = members.where("node != pivot.node")
    met = rest.select(*(F.col(f"pivot.{c}").alias(f"{c}_a") for c in ("node", "n_shingles", "left")),
                      *(F.col(c).alias(f"{c}_b") for c in ("node", "n_shingles", "left"))).where(linked(F.least("left_a", "left_b")))
    links, pivots = None, 1
    while True:
        swap = F.col("node_a") > F.col("node_b")
        pairs = met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"),
                           F.when(swap, F.col("n_shingles_b")).otherwise(F.col("n_shingles_a")).alias("n_shingles_a"),
                           F.when(swap, F.col("n_shingles_a")).otherwise(F.col("n_shingles_b")).alias("n_shingles_b")).distinct()
        bounded = (pairs.join(side(nodes, "a", "counts"), "a").join(side(nodes, "b", "counts"), "b")
                   .withColumn("most", F.least(bound("counts_a", "counts_b"), "n_shingles_a", "n_shingles_b"))
                   .select("a", "b", "n_shingles_a", "n_shingles_b", apart(F.col("most")).alias("near"),
                           linked(F.col("most")).alias("linked")).transform(written))
        chosen = texts_of(bounded.where("linked"), nodes, texts)
        measured = (bounded.where("linked").join(side(chosen, "a", "bytes"), "a").join(side(chosen, "b", "bytes"), "b")
                    .withColumn("common", overlap("bytes_a", "bytes_b"))
                    .select("a", "b", apart(F.col("common")).alias("near"), apart(F.col("common")).alias("far"),
                            linked(F.col("common")).alias("linked")))
        compared = bounded.where("not linked").select("a", "b", "near", F.lit(1.0).alias("far"), "linked").union(measured)
        compared = compared.dropDuplicates(["a", "b"]).transform(written)  # repeated rows give a text twice
        new = compared.where("linked").select("a", "b")
        links = new if links is None else links.union(new).transform(written)

        if pivots == 1:
            rest = (rest.withColumn("a", F.least("node", "pivot.node")).withColumn("b", F.greatest("node", "pivot.node")).drop("pivot")
                    .join(compared.drop("linked"), ["a", "b"], "left").drop("a", "b")
                    .fillna({"near": 0.0, "far": 1.0}))
        components = connected(links)
        rest = rest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        region = Window.partitionBy("region")
        several = F.min("component").over(region) != F.max("component").over(region)
        active = rest.withColumn("several", several).where("several").drop("several").transform(written)
        if active.isEmpty():
            return components

        pivots *= PIVOT_GROWTH
        # Small components first: a missing link has an end outside the largest one.
        # Among equals the most central document, which has the fewest rare shingles.
        alike = F.count("*").over(Window.partitionBy("region", "component"))
        order = Window.partitionBy("region").orderBy("alike", F.desc("left"), "node")
        ranked = active.withColumn("alike", alike).withColumn("place", F.row_number().over(order)).transform(written)
        columns = ["node", "n_shingles", "left", "component", "near", "far", "place"]
        central = ranked.where(F.col("place") <= pivots).select("region", *(F.col(c).alias(f"{c}_a") for c in columns))
        met = central.join(ranked.select("region", *(F.col(c).alias(f"{c}_b") for c in columns)), "region").where(
            (F.col("place_a") < F.col("place_b")) & (F.col("component_a") != F.col("component_b"))
            & linked(F.least("left_a", "left_b")) & window)
        rest = ranked.where(F.col("place") > pivots).drop("component", "alike", "place")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least id it reaches by links."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("bytes"))
    kind = docs.schema[doc_id].dataType.simpleString()
    described = texts.mapInArrow(
        _described(*common_shingles(texts)),
        f"doc_id {kind}, node bigint, n_shingles bigint, counts binary, firsts array<bigint>").transform(written)

    members = region_members(described).transform(written)
    wanted = members.select("node").distinct()
    nodes = described.join(wanted, "node").groupBy("node").agg(
        F.first("counts").alias("counts"), F.min("doc_id").alias("doc_id")).transform(written)

    component = linked_components(members, nodes, texts)
    placed = described.select("doc_id", "n_shingles", "node").join(component, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
