"""Token files and packed sequences hold exactly what the tokenizer gives."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bracketry.llm import packing, token_files, tokens, toxicity
from bracketry.llm.tokens import encoder, tokenizer_file
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


TOKENIZER = Tokenizer.from_file(tokenizer_file())


def whole_text_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("text", ["a \n b\t\tc", "don't 'tis x's.", "a.b,c;d!!", "\x1cfoo bar\x1c", "3.5,a  ", " .,a . ,b", "<|endoftext|>x", "a  <|endoftext|> <|endoftext|>b", "a\t \nb c", "a \u3000b"])
def test_pieces_encode_like_the_whole_text(text):
    assert np.frombuffer(encoder(tokenizer_file()).encode(text), "<u4").tolist() == whole_text_ids(text)


@pytest.mark.parametrize("coverage", [0.5, 0.98, 1.0])
def test_blocks_round_trip(coverage):
    rng = np.random.default_rng(0)
    skewed = np.where(rng.random(5 * 1024) < 0.05, rng.integers(0, 2**32, 5 * 1024), rng.integers(7, 300, 5 * 1024))
    for ids in (skewed, np.full(1024, 9), np.append(np.zeros(1023), 2**32 - 1)):
        words, start = token_files.pack_blocks(ids.astype("<u4"), coverage)
        assert (token_files.unpack_blocks(words, start) == ids).all()


def test_token_files_round_trip(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS, extra="start")
    token_files.write_tokens(docs.unionByName(docs.limit(0)), str(tmp_path / "tokens"))
    got = token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = whole_text_ids(text)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMA)
    token_files.write_tokens(nothing, str(tmp_path / "tokens"))
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).count() == 0
    assert packing.pack_documents(nothing).count() == 0


def test_sequences_hold_every_piece_once(spark):
    docs = documents(spark, ODD_TEXTS * 3, extra="length")
    rows = packing.pack_documents(docs, capacity=128).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in enumerate(ODD_TEXTS * 3, 1):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [i for p in pieces for i in np.frombuffer(p.token_ids, "<u4").tolist()] == whole_text_ids(text)
        assert all(p.length == 128 for p in pieces[1:])
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 128
    whole = packing.assemble_sequences(packing.pack_documents(docs, capacity=128))
    assert whole.selectExpr("sum(octet_length(token_ids))").first()[0] == 4 * sum(r.length for r in rows)


def test_best_fit_fills_sequences():
    runs = packing.plan_best_fit({7: 3, 3: 3, 5: 4, 10: 1}, 10)
    assert max(r.sequence + -(-r.count // r.per) for r in runs) == 6
    assert sum(r.count for r in runs) == 11


def test_the_packed_corpus_holds_its_token_ids(spark):
    docs = documents(spark, [prose(7, 3000), "one", None])
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    assert len(rows) > 3 and all(len(r.token_ids) == 4 * r.length for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(r.token_ids) for r in rows)


def test_frequent_pieces_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 200)
    encode, learned = tokens.Encoder(tokenizer_file()), []
    learn = encode._learn
    monkeypatch.setattr(encode, "_learn", lambda fresh: learned.extend(fresh) or learn(fresh))
    for i in range(400):
        text = f"the river. rare{i} stone{i}x the end{i}"
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == whole_text_ids(text)
        assert len(encode.words) + len(encode.others) + len(encode.older_words) + len(encode.older_others) < 220
    assert learned.count(" river") == learned.count("the") == 1


def test_steps_with_memory_of_their_own_drop_the_encoder():
    first = encoder(tokenizer_file())
    assert encoder(tokenizer_file()) is first
    batch = pa.RecordBatch.from_pydict({"text": ["some words"], "label": [1]})
    assert next(toxicity.labelled_buckets(iter([batch]))).num_rows > 0
    assert encoder(tokenizer_file()) is not first
