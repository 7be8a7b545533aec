"""Similar documents, conversation tries and fill-in-the-middle examples against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest

from bracketry.llm import fill_in_middle, prefix_trie, shingle_join
from tests.llm.rows import ODD_TEXTS, SCHEMA, WORDS, documents, prose


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def groups_of_all_pairs(sets):
    """The smallest id in the group of each, by comparing all pairs."""
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def edited_copies(seed, words, copies):
    """Made-up texts: an original, and copies of it and of each other with a few words changed."""
    rng = random.Random(seed)
    texts = [prose(seed, words)]
    for _ in range(copies):
        parts = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, max(1, len(parts) // 60))):
            parts[rng.randrange(len(parts))] = rng.choice(WORDS)
        texts.append(" ".join(parts))
    return texts


@pytest.mark.parametrize("task_sets", [4096, 7])
def test_similar_documents_are_those_of_all_pairs(spark, monkeypatch, task_sets):
    monkeypatch.setattr(shingle_join, "TASK_SETS", task_sets)
    texts = [t for seed, words in enumerate((7, 9, 12, 40, 150, 600)) for t in edited_copies(seed, words, 15)] + ODD_TEXTS
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(documents(spark, texts, "set_id")).collect()}
    sets = {i: shingles(t) for i, t in enumerate(texts, 1)}
    want = groups_of_all_pairs(sets)
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(texts) / 2


def test_similar_documents_of_nothing(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("boundary", [-1, 22, 99])
def test_linked_sets_meet_whatever_the_boundary(spark, monkeypatch, boundary):
    monkeypatch.setattr(shingle_join, "cheapest_boundary", lambda ranked: boundary)
    texts = [t for seed, words in enumerate((12, 36, 38, 40, 44)) for t in edited_copies(seed, words, 8)]
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(documents(spark, texts)).collect()}
    assert got == groups_of_all_pairs({i: shingles(t) for i, t in enumerate(texts, 1)})


def test_scanning_lists_in_steps_finds_the_same_links(monkeypatch):
    rng = np.random.default_rng(1)
    sets = [np.unique(np.append(rng.integers(0, 60, 50), 100 + i % 3)).astype(np.uint64) for i in range(30)]
    sizes, values = np.array([len(s) for s in sets]), np.concatenate(sets)
    want = shingle_join.links_within(sizes, values, 35)
    monkeypatch.setattr(shingle_join, "STEP_ENTRIES", 40)
    assert shingle_join.links_within(sizes, values, 35) == want != []


TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    """Members, children, leaves and savings of every beginning, by listing them all."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {b: [c for c in members if c and c[:-1] == b] for b in members}
    leaves, saved = {}, {}
    for b in sorted(members, key=len, reverse=True):
        leaves[b] = sum(leaves[c] for c in children[b]) or 1
        saved[b] = (len(members[b]) - 1) * (len(b[-1][1].encode()) if b else 0) + sum(saved[c] for c in children[b])
    return sorted(
        (len(b), min(m), min(members[b[:-1]]) if b else -1, len(m), len(children[b]), leaves[b], saved[b]) for b, m in members.items()
    )


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_of_conversations_that_part(spark, block_turns):
    # Made-up turns of few different texts, so that many conversations begin alike; one is very long, one has no turn.
    rng = random.Random(2)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["é", "no", ""])) for _ in range(rng.randint(1, 7))] for c in range(40)}
    talks |= {50: talks[3] + [("user", str(i)) for i in range(90)], 51: talks[3], 52: []}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    nodes, ends = prefix_trie.build(
        spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS), members=members, block_turns=block_turns
    )
    got = sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
        for r in nodes.collect()
    )
    assert got == plain_trie(talks)
    same = {}
    for conv, turns in talks.items():
        same.setdefault(tuple(turns), []).append(conv)
    want = sorted(hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for c in same.values())
    assert sorted(r.ends_sha256 for r in prefix_trie.id_list_digests(ends).collect()) == want


def test_trie_of_nothing(spark):
    nodes, ends = prefix_trie.build(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_skip_lists_find_every_unit(monkeypatch):
    rng = random.Random(4)
    for ground, fanout, step in ((1, 2, 7), (3, 4, 50), (64, 16, 1 << 20)):
        for name, value in (("GROUND_UNITS", ground), ("FANOUT", fanout), ("STEP_BYTES", step)):
            monkeypatch.setattr(fill_in_middle, name, value)
        for _ in range(60):
            text = "".join(rng.choice(["ab", "Z", " ", "é", "東", "𝄞", "[", "{", "\n", "7"]) for _ in range(rng.randrange(300)))
            units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
            lanes = fill_in_middle.SkipList(text.encode())
            assert lanes.units == len(units)
            for rank in (0, len(units) // 3, len(units)):
                before = "".join(units[:rank])
                assert lanes.find(rank) == (len(before), len(before.encode()))


def test_examples_can_be_restored(spark):
    texts = [*ODD_TEXTS, "a <P> b", "x<S", "M><", *(prose(i, 20 + i) for i in range(80))]
    docs = documents(spark, texts, extra="fim")
    cut = fill_in_middle.transform(docs).select("doc_id", "lang", "text", "fim.*")
    rows = cut.withColumn("restored", fill_in_middle.restore(cut.output, cut.form)).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(texts)
    for r in rows:
        assert r.restored == (r.text or "")
        if r.form == "plain":
            assert (r.output, r.prefix_chars, r.middle_chars) == (r.text or "", None, None)
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            parts = {"P": r.text[:a], "S": r.text[b:], "M": r.text[a:b]}
            assert r.output == "".join(f"<{k}>{parts[k]}" for k in ("PSM" if r.form == "psm" else "SPM"))
    assert all(r.form == "plain" for r in rows if r.text in (None, "", "a <P> b"))
    assert fill_in_middle.transform(spark.createDataFrame([], SCHEMA)).count() == 0
