"""Every query over a folder's tables, and the whole pipeline, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from bracketry.llm import queries
from bracketry.llm.tokens import tokenizer_file
from tests.llm.rows import ODD_TEXTS, prose
from tests.llm.test_shingles_and_turns import groups_of_all_pairs, shingles

TOKENIZER = Tokenizer.from_file(tokenizer_file())
# Made-up benchmark items, and texts of which every third one is marked as toxic by invented insults.
ITEMS = [prose(900 + i, 30).replace("\n", " ") for i in range(4)]
CLEAN = [prose(i, 60 + i) for i in range(10, 130)]
TEXTS = ODD_TEXTS + [t.replace(" ", " grolk zint ", 4) if i % 3 == 0 else t for i, t in enumerate(CLEAN)]
LEAKED, COPY, PLACEHOLDERS = len(TEXTS) + 1, len(TEXTS) + 2, len(TEXTS) + 3
TEXTS += [f"{prose(500, 40)}\n{ITEMS[2]}\n{prose(501, 40)}", CLEAN[1], "contains <S> already", *[prose(502, 300)] * 2]
TOXIC = {i for i, t in enumerate(TEXTS, 1) if "grolk" in (t or "")}
PAGES = ["<p>" + "x" * 200, None, "", "short", "<p>" + "x" * 200, "short", "é" * 50, "é" * 50, "<p>" + "x" * 200]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    ids = range(1, len(TEXTS) + 1)
    labels = [(i, int(i not in TOXIC), int(i in TOXIC)) for i in ids]
    tables = {
        "documents": pd.DataFrame({"doc_id": ids, "text": TEXTS, "lang": "en", "source": "made-up", "n_chars": [len(t or "") for t in TEXTS]}),
        "labels": pd.DataFrame(labels, columns=["doc_id", "quality", "toxic"]),
        "benchmark": pd.DataFrame({"item_id": range(len(ITEMS)), "text": ITEMS}),
        "pages": pd.DataFrame({"page_id": range(1, len(PAGES) + 1), "url": "http://example.org/", "html": PAGES}),
    }
    for name, table in tables.items():
        table.to_parquet(folder / f"{name}.parquet", index=False)
    return str(folder)


def ids_of(text):
    return np.array([*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def by_id(rows):
    rows = list(rows)
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_files(spark, folder):
    got, start = by_id(queries.token_file_documents(spark, folder).collect()), 0
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS, 1):
        ids = ids_of(text)
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces(spark, folder):
    rows = queries.packed_pieces(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS, 1):
        ids, at = ids_of(text), 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces.pop(i))):
            assert (piece, start) == (number, at) and crc == zlib.crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids) and number == (len(ids) - 1) // 2048
    assert not pieces
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    room = []
    for length in sorted((r.length for r in rows), reverse=True):  # best fit, one piece at a time
        fits = [(left, k) for k, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(2048 - length)
    assert len(sequences) <= len(room)


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, text in enumerate(TEXTS, 1):
        words = words_of(text)
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(queries.near_duplicate_groups(spark, folder).collect())
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_similar_shingle_groups(spark, folder):
    sets = {i: shingles(t) for i, t in enumerate(TEXTS, 1)}
    want = groups_of_all_pairs(sets)
    assert by_id(queries.similar_shingle_groups(spark, folder).collect()) == {i: (len(sets[i]), want[i]) for i in sets}


def test_document_shards(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS, 1)
    }
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(TEXTS) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(8) for k in range(sizes[s])]
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}


def test_archived_pages(spark, folder):
    want, first = {}, {}
    for i, html in enumerate(PAGES, 1):
        payload = (html or "").encode()
        source = first.setdefault(payload, i) if len(payload) >= 100 else i
        kind = ("response", None) if source == i else ("revisit", source)
        want[i] = (len(payload), hashlib.sha256(payload).hexdigest(), *kind)
    assert by_id(queries.archived_pages(spark, folder).collect()) == want


@pytest.mark.parametrize("query, label, folds, fold", [("toxicity_scores", "toxic", 5, 0), ("quality_scores", "quality", 3, 1)])
def test_scores_never_see_held_out_labels(spark, folder, tmp_path, query, label, folds, fold):
    got = by_id(getattr(queries, query)(spark, folder).collect())
    held_out = {i: zlib.crc32(str(i).encode()) % folds == fold for i in range(1, len(TEXTS) + 1)}
    assert {i: r[0] for i, r in got.items()} == held_out
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in got.values())
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    if label == "toxic":
        truth = dict(zip(labels["doc_id"], labels[label]))
        tested = [i for i in got if held_out[i] and i > len(ODD_TEXTS)]
        assert sum(got[i][2] == truth[i] for i in tested) >= 0.9 * len(tested)
    labels[label] = labels[label].where(~labels["doc_id"].map(held_out), 1 - labels[label])
    labels.to_parquet(tmp_path / "labels.parquet", index=False)
    pd.read_parquet(f"{folder}/documents.parquet").to_parquet(tmp_path / "documents.parquet", index=False)
    again = by_id(getattr(queries, query)(spark, str(tmp_path)).collect())
    assert {i: r[1] for i, r in again.items()} == pytest.approx({i: r[1] for i, r in got.items()}, abs=1e-6)


def test_quality_verdicts(spark, folder):
    rows = queries.quality_verdicts(spark, folder).collect()
    assert {r.doc_id: r.n_words for r in rows} == {i: len(words_of(t)) for i, t in enumerate(TEXTS, 1)}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in rows)


def test_benchmark_leaks(spark, folder):
    assert [(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()] == [(LEAKED, 2)]


def test_documents_without_repeated_lines(spark, folder):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS, 1):
        kept = []
        for line in (text or "").split("\n"):
            normal = re.sub(r"[\x00-/:-@\[-`{-\x7F]+", " ", line.lower()).strip(" ")
            if not normal or normal not in seen:
                kept.append(line)
            seen.add(normal)
        want[i] = None if text is None else "\n".join(kept)
    rows = queries.documents_without_repeated_lines(spark, folder).collect()
    assert {r.doc_id: r.text for r in rows} == want


def test_fill_in_middle_examples(spark, folder):
    want = {}
    for i, text in enumerate(TEXTS, 1):
        text = text or ""
        tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        want[i] = (len(tokens), form, *sizes, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text)))
    got = by_id(queries.fill_in_middle_examples(spark, folder).collect())
    assert got == want and got[PLACEHOLDERS][1] == "plain"


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += r.token_ids
    clean = {i for i in range(len(ODD_TEXTS) + 1, LEAKED) if i not in TOXIC}
    assert clean <= ids.keys() and not ids.keys() & (TOXIC | {LEAKED, COPY, len(TEXTS)})
    assert all(ids[i] == ids_of(TEXTS[i - 1]).tobytes() for i in clean)
