"""Text counts against plain Python, and classifiers on documents that follow a known rule."""

import re
from collections import Counter

from pyspark.sql import functions as F

from bracketry.llm import quality_rules, rule_ensemble, toxicity
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


def test_counts_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a a a a a", "x y z x y z\nx y z\nx y z", "## <b> && |%*$", "a b c a b c b c a"]
    rows = quality_rules.judge(documents(spark, texts, extra="n_words")).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [counts(t) for t in texts]
    assert [r.base_failed for r in rows] == [n[0] < 50 or n[4] > 0.5 * n[0] for n in got]


def test_texts_far_from_their_language_fail(spark):
    plain = [prose(i, 200).replace("1", " the ").replace("2", " of ") for i in range(30)]
    junk = [re.sub(r" ", "%%% ", plain[0]), plain[1].upper()]
    rows = quality_rules.judge(documents(spark, plain + junk)).orderBy("doc_id").collect()
    assert all(r.kept for r in rows[:30]) and not any(r.kept for r in rows[30:])
    assert quality_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_distance_runs_from_equal_to_disjoint(spark):
    row = spark.range(1).select(*[
        quality_rules.distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))
        for p, q in [((0.5, 0.5), (0.5, 0.5)), ((1.0, 0.0), (0.0, 1.0))]
    ]).first()
    assert tuple(row) == (0.0, 1.0)


def test_rules_learn_a_limit_on_a_statistic(spark):
    texts = [prose(i, 80) if i % 2 else prose(i, 80).replace(" ", "## ") for i in range(80)]
    docs = documents(spark, [*texts, None], extra="score")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(1, 61)], "doc_id long, good boolean").selectExpr("doc_id", "int(good) AS good")
    stats = rule_ensemble.statistics(docs)
    model = rule_ensemble.fit(stats, labels, "good", trees=4)
    scores = {r.doc_id: r.s for r in stats.select("doc_id", model.score().alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(61, 81)) and 0 <= scores[81] <= 1
    assert rule_ensemble.fit(stats, labels.limit(0), "good") == rule_ensemble.RuleModel(0.0, ())


def test_printed_trees_become_rules():
    # The form in which Spark prints a tree, written by hand.
    printed = """model
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.0)
     If (feature 1 > 5.0)
      Predict: 1.0
     Else (feature 1 <= 5.0)
      Predict: 0.0
    Else (feature 0 > 2.0)
     Predict: 0.0"""
    assert rule_ensemble.tree_rules(printed, ["a", "b"]) == {
        (("a", "<=", 2.0),), (("a", "<=", 2.0), ("b", ">", 5.0)), (("a", "<=", 2.0), ("b", "<=", 5.0)), (("a", ">", 2.0),),
    }


def test_machine_learns_a_pair_of_terms(spark):
    # Made-up rule: a text counts as toxic when both marked words occur, not when one does.
    marks = [("", ""), ("grumble", ""), ("", "neighbours"), ("grumble", "neighbours")]
    texts = [f"{prose(i, 12)} {marks[i % 4][0]} {marks[i % 4][1]}" for i in range(400)]
    docs = documents(spark, [*texts, None, ""], extra="score")
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 3)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, "toxic", features=30)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = [(scores[i + 1] >= 0.5) == (i % 4 == 3) for i in range(300, 400)]
    assert sum(right) >= 95 and scores[401] == scores[402] < 0.5


def test_without_labels_every_text_scores_a_half(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, labels, "toxic")).collect()} == {0.5}
