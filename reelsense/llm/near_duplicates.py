"""Near-duplicate texts by MinHash signatures of word shingles, verified exactly.

Every text has a MinHash signature cut into the labels of several trees. Texts are candidates
where they share a label of fixed depth in some tree. The depth follows from the threshold and the
target recall: it is the greatest at which pairs at the threshold still meet often enough.
Candidate pairs are then verified by the exact Jaccard similarity of their shingle sets.

Copies of one text are a single entry throughout. Each pair of texts belongs to the first
tree in which it meets and is verified there only. Tree nodes with many texts are split into
pairs of blocks, so no task holds more than two blocks and no pair is ever written out: a
task returns, for each text, its number of links and one text it is connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reelsense.llm.stored import stored
from reelsense.llm.text_arrays import TextChunk, chunks, limit_batches, mix

TREES = 24
MAX_DEPTH = 8
TARGET_RECALL = 0.9999
DEFAULT_THRESHOLD = 0.8
BLOCK = 512
PAIRS_AT_ONCE = 1 << 18

GROUP = ["node", "low", "high"]


def prefix_depth(threshold: float, recall: float = TARGET_RECALL, trees: int = TREES) -> int:
    """The longest prefix at which similar pairs meet in some tree with the wanted probability."""
    depth = MAX_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def tree_nodes(texts: list[str], depth: int) -> np.ndarray:
    """For each text the node it falls into in every tree; wordless texts have zeros."""
    shingles, offsets = TextChunk(texts).shingles()
    nodes = np.zeros((len(texts), TREES), np.int64)
    worded = np.diff(offsets) > 0
    if not worded.any():
        return nodes
    multipliers = np.random.default_rng(11).integers(1, 1 << 63, (TREES, MAX_DEPTH)).astype(np.uint64) | np.uint64(1)
    starts = offsets[:-1][worded]
    for tree in range(TREES):
        prefix = np.full(len(starts), tree + 1, np.uint64)
        for level in range(depth):
            prefix = mix(prefix + np.minimum.reduceat(shingles * multipliers[tree, level], starts))
        nodes[worded, tree] = prefix.view(np.int64)
    return nodes


def forest(text: Column, depth: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def fall(column: pd.Series) -> pd.Series:
        return pd.Series([row for _, held in chunks(column) for row in tree_nodes(held, depth)], dtype=object)

    return fall(text)


@F.pandas_udf(ArrayType(LongType()))
def shingle_set(column: pd.Series) -> pd.Series:
    """The distinct shingle hashes of each text."""
    rows = []
    for _, held in chunks(column):
        shingles, offsets = TextChunk(held).shingles()
        rows += [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(offsets, offsets[1:], strict=False)]
    return pd.Series(rows, dtype=object)


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that the rows of a group are never in two of them."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        last = (batch[GROUP] == batch[GROUP].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        rest = batch.iloc[cut:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def own_pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that meet in their group's tree and in none before it."""
    keys = rows[GROUP].to_numpy()
    ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(rows))
    end = ends[np.searchsorted(ends, np.arange(len(rows)), side="right")]
    nodes, node, block = np.stack(rows["nodes"].to_numpy()), keys[:, 0], rows["block"].to_numpy()
    two_blocks = keys[:, 1] != keys[:, 2]
    partners = end - np.arange(len(rows)) - 1
    totals = np.concatenate(([0], np.cumsum(partners)))
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(totals, totals[first] + PAIRS_AT_ONCE, side="right")) - 1)
        left = np.repeat(np.arange(first, last), partners[first:last])
        right = left + 1 + np.arange(len(left)) - (totals[left] - totals[first])
        kept = ~two_blocks[left] | (block[left] != block[right])
        left, right = left[kept], right[kept]
        shared = nodes[left] == nodes[right]
        kept = nodes[left, shared.argmax(axis=1)] == node[left]
        yield left[kept], right[kept]
        first = last


def with_own_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that have a pair to verify in their group."""
    for rows in whole_groups(batches):
        used = np.zeros(len(rows), bool)
        for left, right in own_pairs(rows):
            used[left] = used[right] = True
        yield rows[used]


def verified(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Count the links of each text in its group and name one text it is connected with."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches):
            sizes = rows["shingles"].map(len).to_numpy()
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            distinct, ids = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)
            marked = np.zeros(len(distinct), bool)
            links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

            def find(at: int, root: np.ndarray = root) -> int:
                while root[at] != at:
                    root[at] = at = root[root[at]]
                return at

            for left, right in own_pairs(rows):
                # sizes alone rule out pairs whose smaller set is too small
                near = np.minimum(sizes[left], sizes[right]) >= threshold * np.maximum(sizes[left], sizes[right])
                left, right = left[near], right[near]
                cuts = np.flatnonzero(np.diff(left, prepend=-1, append=-1))
                for a, b in zip(cuts, cuts[1:], strict=False):
                    one, others = left[a], right[a:b]
                    own = ids[offsets[one] : offsets[one + 1]]
                    marked[own] = True
                    common = np.array([np.count_nonzero(marked[ids[offsets[o] : offsets[o + 1]]]) for o in others])
                    marked[own] = False
                    similar = others[common >= threshold * (sizes[one] + sizes[others] - common) - 1e-9]
                    links[one] += len(similar)
                    links[similar] += 1
                    for other in similar:
                        root[find(other)] = find(one)
            linked = np.flatnonzero(links)
            texts = rows["text_no"].to_numpy()
            yield pd.DataFrame({"text_no": texts[linked], "other": texts[[find(i) for i in linked]], "links": links[linked]})

    return verify


def smallest_connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """For each ``text_no`` in the edges (text_no, other), the smallest number it is connected with.

    Every round takes the least label among the neighbours and then that label's own label,
    so the rounds needed grow with the logarithm of the longest chain.
    """
    both = edges.select(F.col("text_no").alias("a"), F.col("other").alias("b"))
    both = stored(spark, both.union(both.select("b", "a")).distinct(), "links")
    labels = stored(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("least")))
        jump = labels.select(F.col("a").alias("least"), F.col("label").alias("further"))
        fresh = (labels.join(near, "a").join(jump, "least", "left")
                 .select("a", F.least("label", "least", "further").alias("label"),
                         (F.least("least", "further") < F.col("label")).alias("changed")))
        fresh = stored(spark, fresh, "labels")
        labels = fresh.drop("changed")
        if fresh.where("changed").isEmpty():
            return labels.withColumnRenamed("a", "text_no")


def text_key(text_col: str) -> Column:
    """A digest that equal texts share; null counts as empty."""
    return F.md5(F.coalesce(F.col(text_col), F.lit("")))


def place(doc_id: Column, key: Column) -> Column:
    """Names a document and its text without nulls, so that deduplicating and joining share one shuffle."""
    return F.concat_ws(":", doc_id.cast("string"), key)


def duplicate_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per distinct text: ``key``, ``first_id``, ``class_id``, ``kept`` and ``n_links``.

    ``first_id`` is the smallest id with the text and ``class_id`` the smallest of its class.
    ``kept`` marks the one text that stands for the class.
    """
    limit_batches(spark)
    depth = prefix_depth(threshold)
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    texts = (rows.select("id", "key", forest(F.col("text"), depth).alias("nodes"))
             .groupBy("key").agg(F.min("id").alias("first_id"), F.first("nodes").alias("nodes")))
    texts = stored(spark, texts.withColumn("text_no", F.monotonically_increasing_id()), "texts")

    members = texts.select("text_no", F.explode("nodes").alias("node")).where("node != 0")
    crowded = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (members.join(crowded, "node")
               .select("node", "text_no", F.pmod(F.xxhash64("text_no"), blocks).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
               .select("node", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "text_no")
               .join(texts.select("text_no", "nodes"), "text_no"))
    shape = "text_no long, node long, low int, high int, block int, nodes array<bigint>"
    candidates = (members.repartition(*GROUP).sortWithinPartitions(*GROUP)
                  .select("text_no", *GROUP, "block", "nodes").mapInPandas(with_own_pairs, shape))
    candidates = stored(spark, candidates, "candidates")

    wanted = texts.join(candidates, "text_no", "left_semi").select("text_no", place(F.col("first_id"), F.col("key")).alias("place"))
    sets = (rows.select(place(F.col("id"), F.col("key")).alias("place"), "text").dropDuplicates(["place"])
            .join(stored(spark, wanted, "wanted"), "place").select("text_no", shingle_set("text").alias("shingles")))
    links = (candidates.join(sets, "text_no").repartition(*GROUP).sortWithinPartitions(*GROUP)
             .mapInPandas(verified(threshold), "text_no long, other long, links long"))
    links = stored(spark, links, "verified")

    counts = links.groupBy("text_no").agg(F.sum("links").alias("n_links"))
    classes = smallest_connected(spark, links.select("text_no", "other"))
    found = (texts.drop("nodes").join(counts, "text_no", "left").join(classes, "text_no", "left")
             .withColumn("label", F.coalesce("label", "text_no")))
    # only texts with links share a label, so the others need no grouping
    heads = (found.where("n_links > 0").groupBy("label")
             .agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_no")).alias("head"))
             .select("label", F.col("head.first_id").alias("head_id"), F.col("head.text_no").alias("head_no")))
    found = found.join(heads, "label", "left")
    alone = F.col("head_no").isNull()
    return found.select("key", "first_id", F.when(alone, F.col("first_id")).otherwise(F.col("head_id")).alias("class_id"),
                        (alone | (F.col("head_no") == F.col("text_no"))).alias("kept"),
                        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def join_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Documents are in one class if a chain of texts connects them whose neighbours share at
    least ``threshold`` of their five-word shingles; ``class_id`` is the smallest id in it and
    ``n_links`` the number of different texts that near to the document's own. A text of less
    than five words is one shingle. Equal texts are always in one class, also empty ones, and
    null counts as empty. Repeated rows stay; a class whose ids are all null has no class id.
    """
    classes = duplicate_classes(spark, docs, id_col, text_col, threshold)
    rows = docs.select(F.col(id_col), text_key(text_col).alias("key"))
    return rows.join(stored(spark, classes, "classes"), "key").select(id_col, "class_id", "n_links")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The documents without near duplicates: of each class one row stays, with all its columns.

    The document with the smallest id of the class stays.
    """
    kept = duplicate_classes(spark, docs, id_col, text_col, threshold).where("kept")
    held = "_place"
    while held in docs.columns:
        held += "_"
    kept = stored(spark, kept.select(place(F.col("first_id"), F.col("key")).alias(held)), "kept")
    rows = docs.withColumn(held, place(F.col(id_col), text_key(text_col))).dropDuplicates([held])
    return rows.join(kept, held, "left_semi").select(*docs.columns)
