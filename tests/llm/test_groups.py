"""Near copies, connected components and repeated lines against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from bracketry.llm import line_dedup, line_words, simhash
from bracketry.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, SCHEMA, WORDS, documents, prose


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (9, 8), (8, 9)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 260))} | {8: 8, 9: 8}
    assert got == want
    assert connected_components(edges.limit(0)).count() == 0


def test_index_finds_the_groups_of_all_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64))
    codes = np.unique(centres[rng.integers(0, 40, 600)] ^ np.bitwise_xor.reduce(flips, axis=1))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    monkeypatch.setattr(simhash, "STEP_PAIRS", 64)
    labels = simhash.GrayIndex(codes, np.array([0])).link(4)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    want = np.arange(len(codes))
    while True:
        low = np.array([want[row].min() for row in near])
        if (low == want).all():
            break
        want = low
    assert (labels == want).all()


def test_crowded_blocks_are_split_without_losing_links(spark, monkeypatch):
    docs = documents(spark, [prose(3, 300) + f" end{i}" for i in range(12)] + [prose(4, 300)])
    whole = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", 3)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == whole
    assert whole[13] == 13


def test_near_copies_of_odd_documents(spark):
    docs = documents(spark, ODD_TEXTS, extra="fp")
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert [got[i] for i in (1, 2, 3)] == [(0, 1)] * 3
    assert got[8] == got[9] and got[9][1] == 8
    kept = simhash.keep_one_per_group(docs, simhash.near_duplicates(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_lines_leave_their_first_place(spark):
    # Made-up lines: a footer with one word changed in a long line, and one too short for near repeats.
    footer = " ".join(f"word{i}" for i in range(60))
    changed = footer.replace("word30", "word30 more")
    texts = [f"first text here\n{footer}", f"Second.\n{footer.upper()}!\n\nshort line", "Short line.\n\nthird", None, "", changed]
    docs = documents(spark, texts, extra="n_lines_removed")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1].text == texts[0] and got[2].text == "Second.\n\nshort line" and got[3].text == "\nthird"
    assert (got[4].text, got[5].text) == (None, "")
    assert [got[i].n_lines_removed for i in range(1, 7)] == [0, 1, 1, 0, 0, 1]
    assert got[6].text == ""
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_a_key_keep_their_own_lines(spark):
    # Made-up rows: two different texts under one key.
    rows = [(1, "a line found once"), (2, "seen before"), (2, "found nowhere else"), (3, "seen before")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "a line found once"), (2, "found nowhere else"), (2, "seen before"), (3, "")]


def test_edited_lines_are_found_whatever_their_length(spark):
    # Made-up lines, each followed by a copy with a tenth or a fifth of its words replaced, left out or doubled.
    rng = random.Random(11)
    lines = []
    for i in range(300):
        words = [rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(rng.randint(5, 120))]
        edited = list(words)
        for at in sorted(rng.sample(range(len(words)), len(words) // (5, 10)[i % 2]), reverse=True):
            edited[at : at + 1] = rng.choice([[f"new{at}"], [], [words[at]] * 2])
        lines += [" ".join(words), " ".join(edited)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, lines)).collect()}
    assert all(got[i] == lines[i - 1] for i in range(1, 601, 2))
    assert sum(got[i] == "" for i in range(2, 601, 2) if len(lines[i - 1].split()) >= 5) >= 0.98 * sum(
        len(line.split()) >= 5 for line in lines[1::2]
    )


def test_lines_with_only_a_common_run_do_not_meet(spark, monkeypatch):
    # Made-up lines: all hold one saying; every tenth has a copy with one word changed.
    rng = random.Random(3)
    lines = []
    for i in range(60):
        words = [rng.choice(WORDS) + str(rng.randrange(10_000)) for _ in range(rng.randint(12, 40))]
        words[5:5] = "zebras zigzag zealously".split()
        lines.append(" ".join(words))
        if i % 10 == 0:
            lines.append(" ".join([*words[:-1], "changed"]))
    # Two more that consist of the saying for the most part.
    lines += ["zebras zigzag zealously " * 3 + end for end in ("today", "tonight")]
    monkeypatch.setattr(line_dedup, "COMMON", 8)
    monkeypatch.setattr(line_dedup, "picked_runs", lambda words: F.array(F.lit(1).cast("long")))
    docs = documents(spark, lines)
    distinct = line_dedup.sketched_lines(docs, "doc_id", "text", 5).select(
        "id", "size", "odd", "runs", F.struct("doc", "at").alias("first"), F.lit(1).alias("n")
    )
    crowded = line_dedup.shared_runs(distinct).drop("lines")
    texts = line_dedup.line_texts(docs, "doc_id", "text", distinct, crowded)
    met = line_dedup.apart(crowded, texts, 0.8).select("id").distinct().join(distinct.select("id", "first"), "id")
    changed = [i for i, line in enumerate(lines, 1) if line.endswith(" changed")]
    assert {r["first"].doc.key for r in met.collect()} == {*changed, *(i - 1 for i in changed), len(lines) - 1, len(lines)}
    got = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).filter("text = ''").collect()}
    assert got == {*changed, len(lines)}


def test_similar_lines_are_linked_by_their_words(spark):
    lines = {1: "a b c d e f g h i j", 2: "a b c X e f g h i j", 3: "a b X Y Z f g h i j"}
    texts = spark.createDataFrame(list(lines.items()), "id long, line string").select("id", line_dedup.word_codes("line").alias("line"))
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert sorted(map(tuple, line_dedup.similar(pairs, texts, 0.8).collect())) == [(1, 2)]


def test_words_of_many_lines_are_hashed_at_once():
    texts = ["One, two;three\n\n--\nONE two three", "", "café 東京 a_b", "\n", "x"]
    words = line_words.words_of_texts([t.lower().encode() for t in texts])
    lines = [re.findall(r"[a-z0-9\x80-\U0010ffff]+", line) for t in texts for line in t.lower().split("\n")]
    assert words.per_line.tolist() == [len(line) for line in lines]
    assert words.per_text.tolist() == [t.count("\n") + 1 for t in texts]
    spelled = [w for line in lines for w in line]
    assert len(set(zip(spelled, words.hashes.tolist()))) == len(set(spelled)) == len(set(words.hashes.tolist()))
    codes = line_words.codes_of_texts([t.lower().encode() for t in texts])
    assert [len(line) for text in codes for line in text.split("\n")] == [len(line) for line in lines]


def test_frequent_lines_leave_their_first_place(spark, monkeypatch):
    # Made-up texts that share a footer, which counts as frequent here.
    monkeypatch.setattr(line_dedup, "FREQUENT", 5)
    got = line_dedup.drop_repeated_lines(documents(spark, [f"text number{i}\nthe same footer" for i in range(20)])).collect()
    assert {r.doc_id: r.text for r in got} == {i + 1: f"text number{i}" + "\nthe same footer" * (i == 0) for i in range(20)}
