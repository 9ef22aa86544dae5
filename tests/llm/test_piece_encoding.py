"""Encodings must equal the library's, and decode to the text they came from."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from tripwise.llm import piece_encoding

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chars_a_pack, chars_a_shelf", [(16_000_000, 32_000_000), (20_000, 50_000)])
def test_equal_to_the_library(spark, tables_tiny, chars_a_pack, chars_a_shelf, monkeypatch):
    monkeypatch.setattr(piece_encoding, "CHARS_A_PACK", chars_a_pack)
    monkeypatch.setattr(piece_encoding, "CHARS_A_SHELF", chars_a_shelf)
    draw = random.Random(2)
    texts = [None, "", " ", "   ", "a", " a  b   ", "a\nb\r\n\tc", "12,345.67!!! (x)", "naïve Straße «ñandú».”", "日本語 क्षि 😀🎉",
             "\x00\x7f", "=" * 500, "the" * 300]
    texts += ["".join(draw.choice("abehinorst  .!") for _ in range(60)) for _ in range(60)]
    texts += [r[0] for r in duckdb.sql(f"SELECT text FROM '{tables_tiny}/documents.parquet'").fetchall()]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, "a", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    got = piece_encoding.decode_texts(piece_encoding.encode_texts(docs, MODEL), MODEL).collect()
    assert sorted(map(str, ((r.doc_id, r.ids, r.text) for r in got))) == sorted(
        str((i, library.encode(t or ""), t or "")) for i, t, _ in rows)


def test_alike_packs_keep_their_own_words(spark):
    """Texts of the same shape under null or repeated ids, each in a partition of its own."""
    rows = [(None, "ab cd"), (None, "ef gh"), (7, "mill town"), (7, "river bridge"), (7, "river bridge")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=MODEL)
    got = piece_encoding.encode_texts(docs, MODEL).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, library.encode(t))) for i, t in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_encoding.encode_texts(docs, MODEL).count() == 0


def test_each_edge_is_checked_against_one_neighbour():
    """So the search for the best path grows with the length of a word, also where it has no break."""
    vocabulary = piece_encoding.load_vocabulary(MODEL)
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p in vocabulary.ranks}
    merges = piece_encoding.Merges(vocabulary, {i: piece_encoding.merge_history(p, vocabulary.ranks) for p, i in ids.items()})
    draw, asked = random.Random(3), []
    word = "".join(draw.choice("abehinorst") for _ in range(3000))
    edges = [(end, start, ids[("▁" + word)[start:end]]) for end in range(1, len(word) + 2)
             for start in range(max(0, end - vocabulary.longest), end) if ("▁" + word)[start:end] in ids]

    def crossed(before: int, after: int) -> bool:
        asked.append((before, after))
        return merges.crossed(before, after)

    assert piece_encoding.best_path(edges, crossed) == SentencePieceProcessor(model_file=MODEL).encode(word)
    assert len(asked) < len(edges)


def test_decoding_needs_no_python_worker(spark):
    """Characters spread over byte pieces are joined, and a byte that is none becomes the replacement character."""
    vocabulary = piece_encoding.load_vocabulary(MODEL)
    space, first = vocabulary.pieces.index("▁"), vocabulary.first_byte
    rows = [([space, *(first + b for b in "é😀".encode())],), ([space, first + 0xC3, space],), ([],)]
    out = piece_encoding.decode_texts(spark.createDataFrame(rows, "ids array<int>"), MODEL)
    assert [r.text for r in out.collect()] == ["é😀", "� ", ""]
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
