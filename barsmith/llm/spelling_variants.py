"""Group words with their spelling variants: words one inserted, deleted or
replaced letter apart.

All words form a trie, whose edges are a distributed table for each level. Every
word walks down the trie as a row of (word, position, node, edits): along its own
path while it has no edit, and from there to other children by one edit. What
reaches the end of a word with one edit is a neighbour.

An edit leaves at least half of a word whole. So words start to branch halfway
down, where nodes have few children, and do so in two tries, one of the words and one
of the words read backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import fresh_dir, materialise, remove_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends every word in the trie; sorts before all letters.
END = "$"
#: The trie holds words of up to so many letters, one level each. Longer ones, which
#: hardly repeat, meet those of fitting length that share a whole half with them.
TRIE_LETTERS = 32


def letter_runs(docs: DataFrame, min_letters: int = 5) -> DataFrame:
    """doc_id and word, one row for each run of at least ``min_letters`` Latin letters in
    ``docs``, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    plain = F.octet_length("word") == F.length("word")  # all ASCII, for which lower() is fast
    return (docs.select("doc_id", F.explode(runs).alias("word"))
            .withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))))


def frequent_words(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """word and n, how often it occurs, for words of enough letters and occurrences."""
    return (words.select("word").filter(F.length("word") >= min_letters)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of words of up to ``TRIE_LETTERS`` letters that are one edit apart.

    Words of each length have a trie of their own. At most one edit is made, where the paths
    part: a walker takes another letter than its own in its trie, or skips its own letter and
    goes on in the trie of shorter words. Of two words of one length only the one with the
    smaller letter walks to the other, so each pair is found from one side.
    """
    spark, folder = words.sparkSession, fresh_dir(words.sparkSession, "trie")
    length = F.length("word")
    words = words.filter(length <= TRIE_LETTERS)
    both = (words.select(F.lit(False).alias("backward"), length.alias("size"), F.concat("word", F.lit(END)).alias("text"), F.floor(length / 2).alias("half"))
            .union(words.select(F.lit(True), length, F.concat(F.reverse("word"), F.lit(END)), F.ceil(length / 2))))
    letter = lambda position: F.substring(F.col("text"), position, F.lit(1))
    trie, depth = ["backward", "size"], F.length("node")
    passing = (both.select(*trie, "text", F.explode(F.sequence(F.col("half").cast("int"), "size")).alias("depth"))
               .select(*trie, "text", F.substring("text", F.lit(1), F.col("depth")).alias("node")))
    passing.select(*trie, F.concat("node", letter(depth + 1)).alias("child")).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    parents = edges.withColumn("node", F.substring("child", F.lit(1), F.length("child") - 1))
    replaced = (passing.join(parents, [*trie, "node"]).filter(F.col("child") > F.concat("node", letter(depth + 1)))
                .select(*trie, "text", F.col("child").alias("node"), F.lit(0).alias("skipped")))
    dropped = (passing.filter((depth < F.col("size")) & (letter(depth + 1) != letter(depth + 2)))
               .select("backward", F.col("size") - 1, "text", "node", F.lit(1)))
    replaced.union(dropped).write.parquet(f"{folder}/0")
    levels = [f"{folder}/0"]
    while True:
        # All walkers go down one level. Those whose next edge is missing end here.
        reached = spark.read.parquet(levels[-1])
        walking = reached.filter(~F.endswith("node", F.lit(END)))
        if walking.isEmpty():
            break
        step = walking.withColumn("child", F.concat("node", letter(depth + F.col("skipped") + 1)))
        levels.append(f"{folder}/{len(levels)}")
        step.join(edges, [*trie, "child"]).select(*trie, "text", F.col("child").alias("node"), "skipped").write.parquet(levels[-1])
    plain = lambda c: F.when(F.col("backward"), F.reverse(F.rtrim(c, F.lit(END)))).otherwise(F.rtrim(c, F.lit(END)))
    done = spark.read.parquet(*levels).filter(F.endswith("node", F.lit(END)))
    pairs = materialise(done.select(plain(F.col("text")).alias("a"), plain(F.col("node")).alias("b")))
    remove_dir(spark, folder)
    return pairs


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b) one edit apart where a is longer than ``TRIE_LETTERS`` and b not longer than a."""
    length, size = F.length("word"), F.col("size")

    def halves(table: DataFrame, name: str) -> DataFrame:
        # Both halves of a word of the given size, by their digests; one of them is whole in b.
        ends = F.array(F.substring("word", F.lit(1), F.floor(size / 2).cast("int")), F.right("word", F.ceil(size / 2)))
        return table.select(F.col("word").alias(name), "size", F.posexplode(F.transform(ends, F.md5)).alias("side", "half"))

    long = words.filter(length > TRIE_LETTERS).withColumn("size", length)
    near = words.filter(length >= TRIE_LETTERS).withColumn("size", F.explode(F.array(length, length + 1)))
    pairs = halves(long, "a").join(halves(near, "b"), ["size", "side", "half"]).filter("a <> b")
    return pairs.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def neighbours(words: DataFrame) -> DataFrame:
    """word and near for all words of the column ``word`` that are one edit apart, each pair both ways."""
    pairs = _trie_pairs(words).union(_long_pairs(words))
    return pairs.union(pairs.select("b", "a")).distinct().toDF("word", "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of ``forms`` (word, form) ends. Each round doubles the
    stretch that a word has followed, so rounds grow with the logarithm of the longest chain."""
    reached = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialise(reached.join(ahead, "root", "left"))
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter("further is not null").isEmpty():
            return reached


def group_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """The spelling variants among ``words``, a table with one row per occurrence.

    For each word that is long and frequent enough: n occurrences, n_near words one edit
    apart, and its form, the most frequent of these if it is at least twice as
    frequent as the word (ties: the first in code-point order). Following forms to the last
    gives the root, the word itself if it has no form. Null words are left out.
    """
    counted = materialise(frequent_words(words, min_letters, min_count))
    near = neighbours(counted).join(counted.toDF("near", "near_n"), "near")
    best = (near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")))
    leads = F.col("near_n") >= 2 * F.col("n")
    found = materialise(counted.join(best, "word", "left").select(
        "word", F.when(leads, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("near_n")).alias("form_n")))
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
