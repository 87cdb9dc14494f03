"""Group near copies of texts by order-sensitive min-hashing.

A text is the series of its five-word shingles, repeats numbered. A sketch takes
the few shingles with the lowest hashes and keeps the order in which they stand,
so two texts get the same sketch mostly if one can be edited into the other in a
few places. Texts that share a sketch are compared by aligning their words in a band
around the diagonal, and those that have enough words in common form groups.

A short text has too few shingles for sketches to differ, so short texts are also
compared wherever they share one of the rare shingles that texts with similar sets of
shingles must share.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.words import SHINGLE_WORDS, WordSpans, mix, number_repeats, shingles, text_blocks
from barsmith.session import materialise

SIMILARITY = 0.8
#: Shingles in a sketch and sketches of a text. Texts in crowds that the first level
#: can't part go to the next one, whose longer sketches only closer texts share.
LEVELS = ((2, 20), (12, 128))
#: So many sketches of each text are looked at first. The groups that they form, mostly of
#: texts that share nearly all sketches, needn't be compared for the others.
FIRST = 3
#: Texts of up to so many shingles are found for certain if their shingles are similar.
SHORT = 50
#: Texts that share a sketch are compared in cells of about so many.
CELL = 4
#: Texts in a block when pairs are compared; a task holds two blocks at a time.
BLOCK = 1000
#: Bytes of word hashes in a block when the texts of a crowd are compared with each other.
CROWD_BYTES = 4 << 20
#: Stands for a null doc_id.
NO_ID = 2**63 - 1


def word_series(block: list[bytes]) -> list[np.ndarray]:
    """The hashes of each text's words, in 32 bits."""
    spans = WordSpans(block)
    hashes = spans.hashes().astype(np.uint32)
    return [hashes[a:b] for a, b in zip(spans.offsets[:-1], spans.offsets[1:])]


def shingle_series(words: np.ndarray) -> np.ndarray:
    """The numbered shingles of a series of words, in their order."""
    return number_repeats(shingles(words.astype(np.uint64)))


def sketch(series: np.ndarray, length: int, count: int) -> np.ndarray:
    """``count`` sketches: each hashes the ``length`` shingles with the lowest
    values of its own hash function, in text order. A shorter series gives all."""
    length = min(length, len(series))
    if not length:
        return np.zeros(0, np.int64)
    salts = np.arange(1, count + 1, dtype=np.uint64)
    lowest = np.empty((count, length), np.uint64)
    for i, salt in enumerate(mix(salts)):
        at = np.argpartition(mix(series + salt), length - 1)[:length]
        lowest[i] = series[np.sort(at)]
    keys = salts
    for column in lowest.T:
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + column
    return mix(keys).view(np.int64)


def _words_in_place(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> int:
    """Words of ``a`` that equal the word of ``b`` beside them, as the last common shingle
    before them (for the first words, the first one) lays the texts side by side."""
    position = np.arange(len(a))
    last = np.maximum(np.searchsorted(at_a, position, "right") - 1, 0)
    beside = position + (at_b - at_a)[last]
    inside = (beside >= 0) & (beside < len(b))
    return int((a[inside] == b[beside[inside]]).sum())


def aligned_similarity(a: tuple, b: tuple, least: float = SIMILARITY) -> float:
    """The share of the longer text's words that the texts have in common in the same
    order, or 0 if that is below ``least``. Each text is given as its words and shingles.

    Shingles in common, in the same order and within the band that ``least`` leaves, lay
    the texts side by side; the words between them are compared in place."""
    (words_a, grams_a), (words_b, grams_b) = a, b
    longer, shorter = max(len(words_a), len(words_b)), min(len(words_a), len(words_b))
    if shorter < least * longer - 1e-9:
        return 0.0
    _, at_a, at_b = np.intersect1d(grams_a, grams_b, assume_unique=True, return_indices=True)
    order = np.argsort(at_a)
    order = order[np.abs(at_a[order] - at_b[order]) <= (1 - least) * longer + 1e-9]
    at_a, at_b = at_a[order], at_b[order]
    if not len(at_a):
        return 0.0
    if (np.diff(at_b) <= 0).any():
        rising = _longest_rise(at_b)
        at_a, at_b = at_a[rising], at_b[rising]
    common = min(_words_in_place(words_a, words_b, at_a, at_b), _words_in_place(words_b, words_a, at_b, at_a))
    return common / longer if common >= least * longer - 1e-9 else 0.0


def _longest_rise(values: np.ndarray) -> list[int]:
    """Positions of a longest rising series within ``values``."""
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(values), -1)
    for i, value in enumerate(values.tolist()):
        at = bisect_left(ends, value)
        ends[at : at + 1], last[at : at + 1] = [value], [i]
        before[i] = last[at - 1] if at else -1
    found, i = [], last[-1]
    while i >= 0:
        found.append(i)
        i = int(before[i])
    return found[::-1]


def _sketches(batches, length: int, count: int):
    for batch in batches:
        for start, block in text_blocks(batch["text"]):
            part, series = batch.iloc[start : start + len(block)], [shingle_series(words) for words in word_series(block)]
            yield pd.DataFrame({"doc": part["doc"], "doc_id": part["doc_id"], "size": [len(s) for s in series],
                                "keys": [sketch(s, length, count) for s in series]})


def _longer_sketches(batches, length: int, count: int):
    for batch in batches:
        yield pd.DataFrame({"doc": batch["doc"], "keys": [sketch(shingle_series(np.frombuffer(s, np.uint32)), length, count) for s in batch["series"]]})


def _series(batches):
    for batch in batches:
        for start, block in text_blocks(batch["text"]):
            part = batch.iloc[start : start + len(block)]
            yield pd.DataFrame({"doc": part["doc"], "series": [s.tobytes() for s in word_series(block)]})


def _each_shingle(batches):
    for batch in batches:
        if len(batch):
            series = [shingle_series(np.frombuffer(s, np.uint32)) for s in batch["series"]]
            sizes = np.array([len(s) for s in series])
            yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), sizes), "size": np.repeat(sizes, sizes), "shingle": np.concatenate(series).view(np.int64)})


def _compare(batches, least: float):
    """Similar pairs (a, b) out of rows sorted by cell, in which a cell's texts,
    with ``a`` and ``b`` the same, come before its pairs."""
    cell, series = None, {}
    for batch in batches:
        similar = np.zeros(len(batch), bool)
        for i, (at, a, b, text) in enumerate(zip(batch["cell"], batch["a"], batch["b"], batch["series"])):
            if at != cell:
                cell, series = at, {}
            if a == b:
                words = np.frombuffer(text, np.uint32)
                series[a] = words, shingle_series(words)
            else:
                similar[i] = aligned_similarity(series[a], series[b], least) > 0
        yield batch.loc[similar, ["a", "b"]]


def shared_sketches(sketched: DataFrame) -> DataFrame:
    """doc, place and key of each sketch that other texts have too, out of
    ``sketched`` (doc, keys). Most sketches are one text's alone."""
    each = sketched.select("doc", F.posexplode("keys").alias("place", "key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    return materialise(each.join(shared, "key", "left_semi"))


def candidate_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts to compare, out of ``members`` (key, doc).

    Few texts that share a key are all paired, unless one group has both. More are
    dealt into random cells of about ``CELL``, other cells for every key, and one text of
    each cell is paired with the others. So a crowd costs in proportion to its size, and yet
    becomes one group if its texts are alike.
    """
    crowds = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    dealt = (members.join(crowds, "key").join(groups, "doc", "left")
             .withColumn("group", F.coalesce("group", "doc"))
             .withColumn("cells", F.ceil(F.col("n") / CELL))
             .withColumn("cell", F.when(F.col("n") <= 2 * CELL, 0).otherwise(F.pmod(F.xxhash64("doc", "key"), F.col("cells")))))
    cells = dealt.groupBy("key", "cell").agg(F.collect_list(F.struct("doc", "group")).alias("docs"), F.max("n").alias("n")).filter(F.size("docs") > 1)
    # The first to be paired are those of the smallest hash.
    one = cells.withColumn("docs", F.sort_array("docs")).select(F.explode(F.when(F.col("n") > 2 * CELL, F.slice("docs", 1, 1)).otherwise(F.col("docs"))).alias("x"), "docs")
    pair = one.select("x", F.explode("docs").alias("y")).filter("x.doc < y.doc and x.group <> y.group")
    return pair.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()


def short_pairs(series: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts of up to ``SHORT`` shingles that no group has both of,
    with all whose sets of shingles are at least ``least`` similar.

    Similar texts of given sizes share so many shingles that one of these is among
    the first few of each, in order of rarity. How few depends on both sizes, so
    texts meet by shingle and sizes.
    """
    each = series.filter(F.length("series") <= 4 * (SHORT + SHINGLE_WORDS - 1)).mapInPandas(_each_shingle, "doc long, size long, shingle long")
    seen = each.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("doc").orderBy("n", "shingle")
    ranked = each.join(seen, "shingle").withColumn("rank", F.row_number().over(rarest)).filter("n > 1")
    size, partner = F.col("size"), F.col("partner")
    sizes = F.sequence(F.ceil(size * least - 1e-9), F.least(F.lit(SHORT).cast("long"), F.floor(size / least + 1e-9)))
    needed = F.ceil((size + partner) * (least / (1 + least)) - 1e-9)
    first = ranked.withColumn("partner", F.explode(sizes)).filter(F.col("rank") <= size - needed + 1)
    key = F.xxhash64("shingle", F.least(size, partner), F.greatest(size, partner))
    members = first.select(key.alias("key"), "doc", "size", "partner").join(groups, "doc", "left")
    return _pairs_between_groups(materialise(members.withColumn("group", F.coalesce("group", "doc"))))


def find_links(pairs: DataFrame, series: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` whose texts are at least ``least`` similar.

    Texts are dealt into blocks, and each two blocks have a cell for their pairs.
    A text is sent once to every cell that needs it, not with each of its pairs.
    """
    blocks = series.count() // BLOCK + 1
    in_a, in_b = (F.pmod(F.xxhash64(F.lit("block"), end), F.lit(blocks)) for end in ("a", "b"))
    pairs = materialise(pairs.select((F.least(in_a, in_b) * blocks + F.greatest(in_a, in_b)).alias("cell"), "a", "b"))
    needed = pairs.select("cell", F.explode(F.array("a", "b")).alias("doc")).distinct()
    texts = needed.join(series, "doc").select("cell", F.col("doc").alias("a"), F.col("doc").alias("b"), "series")
    rows = texts.union(pairs.select("cell", "a", "b", F.lit(None).cast("binary")))
    rows = rows.repartition("cell").sortWithinPartitions("cell", F.col("a") != F.col("b"))
    return rows.mapInPandas(partial(_compare, least=least), "a long, b long")


def _compare_blocks(batches, least: float):
    """Similar pairs (a, b) of texts from the two blocks of each row; a row without
    ``others`` compares its block with itself."""
    for batch in batches:
        for row in batch.itertuples():
            one = row.texts if row.others is None else np.concatenate([row.texts, row.others])
            here = len(one) if row.others is None else len(row.texts)
            sizes = np.array([len(t["series"]) for t in one])
            groups = np.array([t["group"] for t in one])
            # A pair that shares a smaller key is compared there.
            keys = [np.asarray(t["keys"])[np.asarray(t["keys"]) < row.key] for t in one]
            held = np.zeros((len(one), len(known := np.unique(np.concatenate(keys)))), np.float32)
            held[np.repeat(np.arange(len(one)), [len(k) for k in keys]), np.searchsorted(known, np.concatenate(keys))] = 1
            open_pairs = (groups[:, None] != groups) & (np.minimum.outer(sizes, sizes) >= least * np.maximum.outer(sizes, sizes) - 1e-6) & (held @ held.T == 0)
            open_pairs = np.triu(open_pairs, 1) if row.others is None else open_pairs[:here, here:]
            words = [np.frombuffer(t["series"], np.uint32) for t in one]
            texts = [(w, shingle_series(w)) for w in words]
            skip = 0 if row.others is None else here
            found = [(one[i]["doc"], one[j + skip]["doc"]) for i, j in np.argwhere(open_pairs) if aligned_similarity(texts[i], texts[j + skip], least)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def crowd_links(crowds: DataFrame, series: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of similar texts that share a key of ``crowds`` (key, doc, group) but no group.

    The texts of a key are cut into blocks, and every two blocks meet in one task, which
    returns only the links. So there is no row for each pair."""
    texts = crowds.groupBy("doc", "group").agg(F.collect_list("key").alias("keys")).join(series, "doc")
    each = materialise(texts.select(F.explode("keys").alias("key"), F.struct("doc", "group", "keys", "series").alias("text")))
    sizes = each.groupBy("key").agg(F.ceil(F.sum(F.length("text.series")) / CROWD_BYTES).cast("int").alias("blocks"))
    dealt = each.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("text.doc"), "blocks").cast("int"))
    blocks = dealt.groupBy("key", "blocks", "block").agg(F.collect_list("text").alias("texts"))
    alone = blocks.select("key", "texts", F.lit(None).cast(blocks.schema["texts"].dataType).alias("others"))
    split = blocks.filter("blocks > 1")
    first = split.filter("block < blocks - 1").withColumn("other", F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)))
    second = split.filter("block > 0").select("key", F.col("block").alias("other"), F.col("texts").alias("others"), F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"))
    met = first.join(second, ["key", "block", "other"]).select("key", "texts", "others")
    return alone.union(met).mapInPandas(partial(_compare_blocks, least=least), "a long, b long")


def _numbered(docs: DataFrame) -> DataFrame:
    """The texts that aren't null, each under the hash of its text as ``doc``."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(F.xxhash64("text").alias("doc"), doc_id.alias("doc_id"), "text").filter("text is not null")


def group_texts(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Every different text that has words, as ``doc`` (the hash of the text), with
    the smallest doc_id that has it and its ``group``, which is one of the group's texts."""
    texts = _numbered(docs)
    schema = "doc long, doc_id long, size long, keys array<long>"
    length, count = LEVELS[0]
    sketched = texts.mapInPandas(partial(_sketches, length=length, count=count), schema).filter(F.size("keys") > 0)
    # Of equal texts one stands for all from here on.
    kept = materialise(sketched.groupBy("doc").agg(F.min("doc_id").alias("doc_id"), F.min("size").alias("size"), F.min("keys").alias("keys")))
    groups = kept.sparkSession.createDataFrame([], "doc long, group long")
    links = more = kept.sparkSession.createDataFrame([], "a long, b long")
    members = shared_sketches(kept.select("doc", "keys"))
    # Only short texts and those that share a sketch are read again; most are neither.
    sharing = members.select("doc").union(kept.filter(F.col("size") <= SHORT).select("doc")).distinct()
    texts = texts.join(kept.join(sharing, "doc").select("doc", "doc_id"), ["doc", "doc_id"], "left_semi")
    series = texts.select("doc", "text").mapInPandas(_series, "doc long, series binary")
    series = materialise(series.groupBy("doc").agg(F.first("series").alias("series")))
    for level, (length, count) in enumerate(LEVELS):
        if level:
            crowds = _mixed_crowds(members, groups)
            if crowds.isEmpty():
                break
            again = series.join(crowds.select("doc").distinct(), "doc").mapInPandas(partial(_longer_sketches, length=length, count=count), "doc long, keys array<long>")
            members = shared_sketches(materialise(again))
        early = F.col("place") < FIRST
        for part in (early, ~early) if not level else (F.lit(True),):
            found = find_links(candidate_pairs(members.filter(part).select("key", "doc"), groups), series, least)
            links = materialise(links.union(found))
            groups = connected_components(links).toDF("doc", "group")
    else:
        # What even the longest sketches leave together is compared block by block.
        crowds = _mixed_crowds(members, groups)
        if not crowds.isEmpty():
            more = crowd_links(crowds, series, least)
    more = materialise(more.union(find_links(short_pairs(series, groups, least), series, least)))
    if not more.isEmpty():
        groups = connected_components(links.union(more)).toDF("doc", "group")
    return kept.select("doc", "doc_id").join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))


def group_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id and ``group`` of every row: the smallest doc_id among the
    documents that are linked to it, directly or through others.

    Equal texts are linked, and so are texts that share a shingle and have at least
    ``least`` of the longer one's words in common, in order. A text of less than five words has one shingle.
    Null texts and texts without words are alone. Rows that repeat a doc_id
    belong each to the group of their own text.
    """
    grouped = materialise(group_texts(docs, least))
    first = grouped.groupBy("group").agg(F.min("doc_id").alias("first"))
    classes = grouped.join(first, "group").select("doc", "first")
    rows = docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("doc"))
    return rows.join(classes, "doc", "left").select("doc_id", F.coalesce(F.nullif("first", F.lit(NO_ID)), "doc_id").alias("group"))


def drop_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each group of ``group_copies``, that with the smallest
    doc_id, with all its columns. Null texts and texts without words stay; of
    rows that repeat doc_id and text one stays."""
    chosen = group_texts(docs, least).groupBy("group").agg(F.min(F.struct("doc_id", "doc")).alias("first")).select("first.*", F.lit(True).alias("chosen"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("doc_id"), F.xxhash64("text").alias("doc"))
    # Joined by id and text, so that the copies of one text are spread over many tasks.
    rows = rows.join(chosen, ["doc_id", "doc"], "left")
    has_words = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return rows.filter(F.col("chosen") | ~has_words).dropDuplicates(["doc_id", "doc"]).select("row.*")


def _mixed_crowds(members: DataFrame, groups: DataFrame) -> DataFrame:
    """key, doc and group of texts that share a key with so many others that not
    all were compared, where these aren't all of one group."""
    grouped = members.select("key", "doc").join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    crowds = grouped.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    crowds = crowds.filter((F.col("n") > 2 * CELL) & (F.col("low") < F.col("high"))).select("key")
    return materialise(grouped.join(crowds, "key").select("key", "doc", "group"))


def _pairs_between_groups(crowds: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts that share a key but no group, where each has the
    ``size`` that the other wants of its ``partner``. Of any such pair one text is
    outside the key's largest group, so that group never meets itself."""
    sizes = crowds.groupBy("key", "group").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    outside = crowds.join(largest, "key").filter("group <> largest").select("key", F.col("doc").alias("other"), F.col("group").alias("other_group"),
                                                                                           F.col("size").alias("partner"), F.col("partner").alias("size"))
    pairs = crowds.join(outside, ["key", "size", "partner"]).filter("group <> other_group")
    return pairs.select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return group_copies(spark.read.parquet(f"{folder}/documents.parquet"))
