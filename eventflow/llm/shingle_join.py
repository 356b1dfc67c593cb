"""Linking near-equal texts by the Jaccard similarity of their word shingles.

A text is the set of its distinct shingles, and two texts link when their sets
overlap enough. The join is exact and never lists the pairs of a group:

1. Equal sets form one class, which stands for all its texts from then on.
2. Linked sets of a given similarity must share some of their first shingles
   in any order common to all. In the order of their hashes, a short beginning
   of each set is counted over the corpus; sets in which too few of these
   shingles occur elsewhere cannot link and leave here, most of the corpus.
3. The whole sets of the rest are ordered from frequent to rare shingles. Linked
   sets differ in so few of them that they have several rare ones in a row in
   common; sets that share such a run form a candidate group. One shingle in
   common would not do: the larger the corpus, the more groups it joins by chance.
4. Each group goes through a prefix tree, which yields the links that join up
   its components. A large group is dealt into blocks, and every pair of blocks
   is a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.components import connected_components
from eventflow.llm.flags import flag_table, flagged
from eventflow.llm.prefix_tree import PrefixTree
from eventflow.llm.text_arrays import (NOT_SPACE, as_lists, lower_ascii, mix, pieces, prefix_hashes, shingle_hashes,
                                       span_hashes, take_runs, utf8, word_spans)

#: Percentage of a set by which its counted beginning is longer than a link needs at least. It sets how many
#: shared shingles a set must show there to stay, and so trades the rows counted against the sets that stay.
MARGIN = 5
#: Shingles of a candidate group in one block.
BLOCK_SHINGLES = 1 << 20


def _distinct_shingles(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and the offset of each text's set.

    A text of fewer words than a shingle has all its words as its only one.
    """
    data, offsets = utf8(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(prefix_hashes(data), starts, ends)
    counts = np.diff(before)
    hashes, texts = [], []
    for length in range(1, size + 1):
        joined = shingle_hashes(words, length)
        own = np.flatnonzero(counts >= size if length == size else counts == length)
        at = take_runs(before[own], counts[own] - length + 1)
        hashes.append(joined[at])
        texts.append(np.repeat(own, counts[own] - length + 1))
    hashes, texts = np.concatenate(hashes), np.concatenate(texts)
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(batch.num_rows + 1))


def _least_overlap(sizes, percent: int):
    """The fewest shingles that a set shares with any set it links with."""
    return -(-sizes * percent // 100)


def _run_length(percent: int) -> int:
    """How many shingles in a row, up to 3, any two sets that link share in an order common to all.

    Shingles of only one of the sets cut the shared ones into runs, one more than there are of them.
    """
    def certain(run: int) -> bool:
        unions = np.arange(1, 1000)
        shared = _least_overlap(unions, percent)
        return bool(((shared == unions) | (shared > (run - 1) * (unions - shared + 1))).all())

    return max(run for run in (1, 2, 3) if certain(run))


def _beginnings(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Each text's set: its number of shingles, a key equal for equal sets, and its first shingles by hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, offsets = _distinct_shingles(piece, size)
            sizes = np.diff(offsets)
            sums = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
            keys = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            lengths = np.minimum(sizes, sizes - _least_overlap(sizes, percent) + -(-sizes * MARGIN // 100))
            first = hashes[take_runs(offsets[:-1], lengths)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(keys, mask=sizes == 0), as_lists(first, np.append(0, np.cumsum(lengths)), pa.int64())],
                ["doc_id", "text_key", "n_shingles", "set_key", "first"])

    return texts.mapInArrow(cut, "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, "
                                 "first array<bigint>")


def _whole_sets(texts: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """The whole sets of the candidates; flags keep most other rows' sets from being moved to the join."""
    row = F.xxhash64("doc_id", "text_key").alias("row")
    flags = texts.sparkSession.sparkContext.broadcast(flag_table(candidates.select(row), "row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            piece = piece.filter(pa.array(flagged(flags.value, piece.column("row").to_numpy())))
            hashes, offsets = _distinct_shingles(piece, size)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), as_lists(hashes.view(np.int64), offsets, pa.int64())],
                ["doc_id", "text_key", "shingles"])

    sets = texts.select("*", row).mapInArrow(cut, "doc_id bigint, text_key bigint, shingles array<bigint>")
    return documents.join_rows(sets, candidates, "inner").select("set_key", "shingles")


def _classes(sets: DataFrame) -> DataFrame:
    """One row for each different set, however many texts have it; ``text`` is the smallest of them."""
    return sets.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_key")).alias("text"), F.first("first").alias("first"))


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Texts (``doc_id, text_key``), one for each set that may link with another by its counted beginning."""
    shingles = classes.select("set_key", F.explode("first").alias("shingle"))
    sets = F.count("*").over(Window.partitionBy("shingle"))
    met = shingles.withColumn("sets", sets).where("sets > 1").groupBy("set_key").agg(F.count("*").alias("met"))
    # A partner has at least percent / 100 of the shingles, and its beginning a margin in proportion.
    needed = F.greatest(F.lit(1), F.floor(F.col("n_shingles") * (MARGIN * percent) / 10_000))
    return classes.join(met, "set_key").where(F.col("met") >= needed).select("set_key", "text.*")


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """Sets most of whose shingles occur in others.

    ``size`` counts all shingles of a set, and ``shingles`` lists the shared
    ones from frequent to rare with how often each occurs (``counts``).
    """
    shingles = sets.select("set_key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # Rows are counted where they meet: a join with counts of their own would move every shingle twice.
    counted = shingles.withColumn("n", F.count("*").over(Window.partitionBy("shingle")).cast("int")).where("n > 1")
    # A set's shingles come from all partitions, so that gathering them before the shuffle would not pay.
    ranked = (counted.repartition("set_key").groupBy("set_key", "size")
              .agg(F.sort_array(F.collect_set(F.struct("n", "shingle")), asc=False).alias("ranked")))
    least = F.ceil(F.col("size") * percent / F.lit(100)).cast("int")
    return (ranked.where(F.size("ranked") >= least)
            .select("set_key", "size", F.col("ranked.n").alias("counts"), F.col("ranked.shingle").alias("shingles")))


def _rare_runs(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, run``: hashes of the runs of rare shingles of which linked sets share one at least.

    A set and one that it links with have at most ``apart`` shingles that are not
    in both. So the rarest ``length * (apart + 1)`` of their union hold a shared run.
    """
    length = _run_length(percent)
    apart = F.floor(F.floor(F.col("size") * 100 / percent) * (100 - percent) / 100)
    first = F.greatest(F.lit(0), F.col("size") - length * (apart + 1)).cast("int")
    last = F.size("shingles") - length
    runs = F.transform(F.sequence(first, last), lambda i: F.xxhash64(*[F.get("shingles", i + k) for k in range(length)]))
    return sets.where(first <= last).select("set_key", F.explode(runs).alias("run"))


def _grouped(sets: DataFrame, percent: int) -> DataFrame:
    """The sets with their candidate ``group``, and the pair of blocks (``left``, ``right``) each copy is for."""
    first = F.min("set_key").over(Window.partitionBy("run"))
    links = _rare_runs(sets, percent).select(first.alias("a"), F.col("set_key").alias("b")).where("a != b").distinct()
    groups = documents.stored(connected_components(links), "candidate-groups")
    members = (sets.join(groups, sets["set_key"] == groups["node"])
               .select("set_key", "size", "counts", "shingles", F.col("component").alias("group")))
    blocks = (members.groupBy("group").agg(F.sum("size").alias("n"))
              .select("group", F.ceil(F.col("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.hash("set_key"), F.col("blocks"))
    others: Column = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    return (members.join(blocks, "group").withColumn("block", block).withColumn("other", F.explode(others))
            .select("set_key", "size", "counts", "shingles", "group", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right")))


def _links(grouped: DataFrame, percent: int) -> DataFrame:
    def join(group: pa.Table) -> pa.Table:
        keys, sizes = group["set_key"].to_numpy(), group["size"].to_numpy()
        lists = group["shingles"].combine_chunks()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        shingles, counts = lists.flatten().to_numpy(), group["counts"].combine_chunks().flatten().to_numpy()
        order = np.lexsort((shingles, counts))[::-1]
        new = np.ones(len(order), np.int64)
        new[1:] = shingles[order][1:] != shingles[order][:-1]
        places = np.empty(len(order), np.int64)
        places[order] = np.cumsum(new) - 1
        # Shingles of one set only are the rarest: they get places of their own after all others.
        alone = sizes - np.diff(offsets)
        places = np.insert(places, np.repeat(offsets[1:], alone), len(order) + np.arange(alone.sum()))
        offsets = np.append(0, np.cumsum(sizes))
        links = PrefixTree(np.split(places, offsets[1:-1]), percent).links()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})

    return grouped.groupBy("group", "left", "right").applyInArrow(join, "a bigint, b bigint")


def _with_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: ``doc_id, text_key, n_shingles, first``.

    ``first`` is the smallest ``doc_id`` and ``text_key`` reachable over links,
    with null ids last; it is null where a text has no shingles.
    """
    texts = documents.keyed(docs)
    beginnings = documents.stored(_beginnings(texts, size, percent), "shingle-beginnings")
    sets = documents.stored(beginnings.drop("first"), "shingle-set-keys")
    classes = documents.stored(_classes(beginnings), "shingle-classes")
    documents.discard(beginnings)
    candidates = documents.stored(_candidates(classes, percent), "shingle-candidates")
    documents.discard(classes)
    ordered = documents.stored(_ordered(_whole_sets(texts, candidates, size), percent), "ordered-shingles")
    linked = connected_components(_links(_grouped(ordered, percent), percent))
    documents.discard(ordered)
    linked = linked.withColumnsRenamed({"node": "set_key", "component": "linked"})

    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min(row).alias("first"))
    classes = classes.join(linked, "set_key", "left").withColumn("linked", F.coalesce("linked", "set_key"))
    smallest = classes.groupBy("linked").agg(F.min("first").alias("first"))
    named = classes.drop("first").join(smallest, "linked").select("set_key", "first")
    return sets.join(named, "set_key", "left").select("doc_id", "text_key", "n_shingles", "first")


def near_equal_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: ``doc_id, text_key, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    text's own included. Words are split at ASCII white space and compared with
    A-Z in lower case. A null or wordless text has no shingles and no links;
    repeated rows link like other equal texts. ``docs`` needs ``doc_id`` and
    ``text``; further columns are left out.
    """
    return _with_first(docs, size, percent).select(
        "doc_id", "text_key", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return (near_equal_groups(documents.read(spark, tables_dir, "documents"), size=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group that links, directly or over others: that of the smallest ``doc_id``.

    Ids need not be unique: of several texts with that id one stays, and rows
    equal in id and text count as one document, wordless ones too. A document
    without an id stays only if none of its group has one.
    """
    stays = F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                       & (F.col("text_key") == F.col("first.text_key")))
    changed = documents.stored(
        _with_first(docs).groupBy("doc_id", "text_key", stays.alias("stays"))
        .agg(F.count("*").alias("rows")).where("not stays or rows > 1"), "copied-texts")
    rows = documents.whole(docs)
    # Only texts of repeated rows are moved to be compared with each other.
    repeated = documents.join_rows(rows, changed.where("stays").select("doc_id", "text_key"), "left_semi")
    return (documents.join_rows(rows, changed.select("doc_id", "text_key"), "left_anti")
            .unionByName(repeated.dropDuplicates(["doc_id", "text_key"])).select("row.*"))
