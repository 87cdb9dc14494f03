"""Jobs on texts, with small rows that the tests invent."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm.components import connected_components
from barsmith.llm.decontamination import drop_contaminated, find_items
from barsmith.llm.filter_audit import audit_documents
from barsmith.llm.language import identify_languages
from barsmith.llm.mixing import mix_sources, mixed_texts, share_budget
from barsmith.llm.near_duplicates import drop_copies, group_copies
from barsmith.llm.quality import score_quality
from barsmith.llm.spelling_variants import group_variants, letter_runs
from barsmith.llm.token_counts import TokenCounter, build_tree, count_tokens, edit_text, read_ranks, recount_edited
from barsmith.llm.toxicity import score_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string"
ODD = [None, "", " \n\t ", "word", "é 😀  x", "long " * 60_000]


def words(seed: int, count: int) -> list[str]:
    letters = np.random.default_rng(seed).integers(97, 123, (count, 6)).astype(np.uint8)
    return [bytes(row).decode() for row in letters]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", None, None, "extra") for i, t in zip(ids, texts)], DOCS)


def test_token_trees_follow_edits():
    counter, draw = TokenCounter(read_ranks()), np.random.default_rng(4)
    count = lambda text: len(counter.encoding.encode_ordinary(text))
    for text in ["", "a", " ".join(words(1, 700)), "x" * 3_000, "it's\u00a0 9,5\u2003 \x1c!  \n\n" * 200]:
        tree = build_tree(counter.leaves(text))
        assert tree[1].tolist() == [len(text), count(text)]
        for inserted in ["", "b", " ", "\n \n", "'s 77", " ".join(words(2, 300))]:
            text, tree, _ = edit_text(counter, text, tree, int(draw.integers(0, len(text) + 1)), int(draw.integers(0, 40)), inserted)
            assert tree[1].tolist() == [len(text), count(text)]


def test_token_counts_of_odd_rows(spark):
    counted = count_tokens(documents(spark, ODD))
    edit = F.struct(F.lit(10**6).alias("position"), F.lit(None).cast("int").alias("removed"), F.lit(" end").alias("inserted"))
    rows = {r["doc_id"]: r for r in recount_edited(counted.withColumn("edits", F.when(F.col("doc_id") < 5, F.array(edit)))).collect()}
    counter = TokenCounter(read_ranks())
    for i, text in enumerate(ODD):
        assert rows[i]["tokens_before"] == len(counter.encoding.encode_ordinary(text or ""))
        edited = (text or "") + " end" if i < 5 else text
        assert rows[i]["text"] == edited and rows[i]["tokens"] == len(counter.encoding.encode_ordinary(edited))
    assert rows[5]["encoded_chars"] == 0


def test_near_copies_are_grouped(spark):
    base = words(3, 400)
    changed = base[:200] + ["other"] + base[201:]
    half = base[:200] + words(9, 200)
    texts = [" ".join(words(5, 300)), " ".join(base), "\n".join(base), " ".join(changed), " ".join(half), " ".join(base), *ODD, "word"]
    docs = documents(spark, texts)
    groups = {r["doc_id"]: r["group"] for r in group_copies(docs).collect()}
    assert groups == {i: i for i in range(len(texts))} | {2: 1, 3: 1, 5: 1, 12: 9}
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(13)) - {2, 3, 5, 12}


def test_a_crowd_with_a_shared_passage_keeps_its_groups_apart(spark):
    passage, texts = words(11, 150), []
    for group in range(40):
        own = words(100 + group, 120)
        texts += [" ".join(passage + own), " ".join(passage + own[:-1] + ["end"])]
    groups = {r["doc_id"]: r["group"] for r in group_copies(documents(spark, texts)).collect()}
    assert groups == {i: i - i % 2 for i in range(80)}


def test_short_near_copies_are_all_found(spark):
    texts = []
    for pair in range(600):
        longer = words(1_000 + pair, 9 + pair % 3)
        texts += [" ".join(longer[:-1]), " ".join(longer)]
    # Alike but for a word in the middle, which leaves 35 of 45 shingles, but 43 of 44 words.
    frame = words(12, 44)
    texts += [" ".join([*frame[:20], word, *frame[21:]]) for word in words(13, 60)]
    groups = {r["doc_id"]: r["group"] for r in group_copies(documents(spark, texts)).collect()}
    assert groups == {i: i - i % 2 if i < 1_200 else 1_200 for i in range(len(texts))}


def test_repeated_and_missing_ids_lose_no_text(spark):
    a, b, c = (" ".join(words(i, 60)) for i in (21, 22, 23))
    docs = documents(spark, [a, a, b, b, c, None], ids=[1, 1, 1, None, None, None])
    assert sorted(r["text"] or "" for r in drop_copies(docs).collect()) == sorted(["", a, b, c])


def test_components_match_a_plain_search(spark):
    pairs = np.random.default_rng(8).integers(0, 300, (220, 2)).tolist() + [[i, i + 1] for i in range(400, 460)]
    root = {}
    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in pairs:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {x: find(x) for x in root if any(x in p and p[0] != p[1] for p in pairs)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_items_are_found_in_long_documents(spark):
    items = {i: words(50 + i, n) for i, n in enumerate([2, 5, 9, 14, 30, 59, 130])}
    items[7] = items[4]
    texts, planted = [], set()
    for i, item in items.items():
        around = words(80 + i, 20_000)
        texts.append(" ".join(around[:11_111] + item + around[11_111:]))
        planted |= {(i, i)} | ({(i, 11 - i)} if i in (4, 7) else set())
    texts += [" ".join(items[5][:30]), " ".join(items[6][:120]), *ODD]
    planted.add((9, 6))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in items.items()), (90, None), (91, " "), (None, "no id")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_items(docs, benchmark).collect()} == planted
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {8, *range(10, 16)}
    assert find_items(docs, benchmark.limit(0)).count() == 0


def test_mix_gives_each_source_its_target(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 9)), "abc"[min(i % 7, 2)]) for i in range(900)] + [(None, None, None), (901, "", "a"), (902, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    got = mixed.toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    for _, part in got.groupby("source_size"):
        assert part["taken"].sum() == pytest.approx(part["target"].iloc[0], abs=20)
    assert mixed.select("doc_id", "taken").exceptAll(mix_sources(docs.repartition(7)).select("doc_id", "taken")).count() == 0
    assert mixed_texts(docs, mixed).agg(F.sum(F.expr("copies * size(split(text, ' '))"))).first()[0] == got["taken"].sum()


def test_budget_beyond_a_source_goes_to_the_others():
    assert share_budget({"a": 10, "b": 100, "c": 0}, {"a": 3, "b": 1, "c": 2}, 100) == {"a": 20.0, "b": 80.0, "c": 0.0}


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_classifiers_learn_and_take_odd_rows(spark, score):
    clean, marked = words(31, 300), ["grumbledore", "snarkfizz", "grumbledorish"]  # invented words that mark label 1
    draw, texts = np.random.default_rng(6), []
    for i in range(400):
        text = list(draw.choice(clean, 40))
        texts.append(" ".join(text[:20] + ([marked[i % 3]] * 2 if i % 2 else []) + text[20:]))
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(300, None), (9_999, 1)], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in score(docs, labels).collect()}
    assert len(found) == 406 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.9
    assert score(docs, labels.limit(0)).count() == 406


def test_languages(spark):
    # Invented words, with endings of their own for each language.
    endings = {"en": ["ing", "tion"], "de": ["ung", "heit"], "fr": ["eaux", "ment"], "es": ["ción", "dad"]}
    draw, rows = np.random.default_rng(2), []
    for i in range(400):
        lang = list(endings)[i % 4]
        rows.append((i, " ".join(w[:3] + draw.choice(endings[lang]) for w in words(i, 30)), lang))
    docs = documents(spark, [r[1] for r in rows] + ODD + ["12 !?", "½"])
    labels = spark.createDataFrame([(i, lang) for i, _, lang in rows[:300]], "doc_id long, label string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, labels).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows[300:]]) > 0.95
    assert [found[i] for i in (400, 401, 402, 406, 407)] == ["und"] * 5
    assert {r["lang_pred"] for r in identify_languages(docs, labels.limit(0)).collect()} == {"und"}


def test_near_copies_against_brute_force(spark):
    draw, texts = np.random.default_rng(15), []
    for i in range(60):
        base = words(2_000 + i, int(draw.integers(30, 400)))
        texts.append(base)
        for _ in range(3):  # a few words replaced, dropped or added
            copy = list(base)
            for at in draw.integers(0, len(copy) - 1, int(len(copy) * draw.uniform(0.01, 0.1)) + 1):
                copy[at : at + draw.integers(0, 2)] = ["new"] * int(draw.integers(0, 2))
            texts.append(copy)
    groups = {r["doc_id"]: r["group"] for r in group_copies(documents(spark, [" ".join(text) for text in texts])).collect()}
    links = missed = 0
    for i, a in enumerate(texts):
        for j in range(i):
            common = np.zeros(len(texts[j]) + 1, int)  # the longest common series of words
            if i // 4 == j // 4:
                for word in a:
                    longer = np.concatenate([[0], np.where(np.array(texts[j]) == word, common[:-1] + 1, 0)])
                    common = np.maximum.accumulate(np.maximum(common, longer))
            if common[-1] >= 0.8 * max(len(a), len(texts[j])):
                links, missed = links + 1, missed + (groups[i] != groups[j])
            assert i // 4 == j // 4 or groups[i] != groups[j]
    assert links > 200 and missed <= 0.1 * links


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_long_texts_teach_too(spark, score):
    clean = words(33, 300)
    draw = np.random.default_rng(7)
    # Label 0 stands on long texts only; an invented word marks label 1.
    texts = [" ".join(["grumbledore" if i % 2 and k % 9 == 0 else w for k, w in enumerate(draw.choice(clean, 40 if i % 2 else 2_500))]) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in score(documents(spark, texts), labels).collect()}
    assert np.mean([(found[i] >= 0.5) == i % 2 for i in range(100, 120)]) > 0.9


def test_filter_interactions_match_a_plain_count(spark):
    texts = ODD + ["w " * 300, "a b c " * 90, "ABC def " * 10, "a|b", " ".join(words(3, 250)), " ".join(words(3, 250)), "x" * 70 + " " + "x" * 70]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, "extra") for i, t in enumerate(texts)], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(10)], "doc_id long, quality int, toxic int")
    seen, rows = set(), []
    for i, text in enumerate(texts):
        text = text or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(split) < 200, "B": 100 * len(set(split)) < 50 * len(split), "D": bool(re.search(r"[#$%&*|]", text)),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": text in seen}
        seen.add(text)
        rows.append(("ab"[i % 2] if i % 5 else "", {k for k, failed in checks.items() if failed}, i < 10 and i % 2, i < 10 and i % 3 == 0))
    expected, shapley = {}, Counter()
    for part in ("a", "b", ""):
        own = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order):
                before = set(order[:step])
                removed = [r for r in own if not before & r[1] and letter in r[1]]
                shapley[part, letter] += len(removed)
                expected[part, "".join(order), step + 1] = (
                    sum(not before & r[1] and letter not in r[1] for r in own), len(removed), sum(letter in r[1] and bool(before & r[1]) for r in own),
                    sum(r[1] == {letter} for r in own), sum(r[2] for r in removed), sum(r[3] for r in removed))
    found = {tuple(r[:3]): tuple(r[3:]) for r in audit_documents(docs, labels).collect()}
    assert found == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}
    assert audit_documents(docs.limit(0), labels).count() == 0


def test_spelling_variants_match_a_plain_search(spark):
    draw, spoken = np.random.default_rng(5), []
    for i in range(150):
        word = "".join(draw.choice(list("abé"), int(draw.integers(5, 9))))
        spoken += [word] * int(draw.integers(1, 12))
    long = "ab" * 30
    spoken += [long] * 7 + [long + "a"] * 3 + [long[:5] + "x" + long[6:]] * 3 + ["x" + "a" * 32] * 3 + ["a" * 32] * 9 + [None, None, None]
    count = {w: n for w, n in Counter(spoken).items() if w and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected, form = {}, {}
    for word, n in count.items():
        others = sorted((-count[w], w) for w in count if near(word, w))
        form[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
        expected[word] = n, len(others)
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        expected[word] += form[word], root, count.get(form[word])
    table = spark.createDataFrame([(w, "extra") for w in spoken], "word string, node string")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["root"], r["form_n"]) for r in group_variants(table).collect()}
    assert found == expected
    assert group_variants(table.limit(0)).count() == 0
    runs = [r["word"] for r in letter_runs(documents(spark, ["ÀB Abcdef-ghijk9lmnop É", None, ""])).collect()]
    assert runs == ["abcdef", "ghijk", "lmnop"]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    # Invented rows: the words that mark labels, a benchmark passage, and a column of a clashing name.
    draw, clean = np.random.default_rng(9), words(41, 500)
    rows, labels = [], []
    for i in range(300):
        text = list(draw.choice(clean, 60))
        if i % 3 == 1:
            text[5:50:4] = ["snarkfizz"] * 12
        if i % 3 == 2:
            text[5:50:4] = ["gl0rp##"] * 12
        rows.append((i, " ".join(text), "en", "ab"[i % 2], 0, 1))
        labels.append((i, int(i % 3 != 2), int(i % 3 == 1)))
    passage = " ".join(words(42, 40))
    rows += [(300, rows[0][1], "en", "a", 0, 1), (303, f"{rows[3][1]} {passage}", "en", "a", 0, 1)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, copies int"),
              "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = {i for i in range(300) if i % 3 == 0}
    assert len(kept & good) > 0.9 * len(good) and len(kept - good) < 10 and not kept & {300, 303}
