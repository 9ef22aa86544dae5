"""Token files must give back exactly what the tokenizer makes of each text."""

from __future__ import annotations

import os
import zlib

import duckdb
import numpy as np
from tokenizers import Tokenizer

from tripwise.llm import token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, tables_tiny, workdir):
    texts = [None, "", " ", "  a   b \n\n c\t", "it's we'll\x1cx\x85y 　z", "<|endoftext|> x", "a<|endoftext|>b  <|endoftext |>", "日本 😀", "ab " * 150_000]
    texts += [r[0] for r in duckdb.sql(f"SELECT text FROM '{tables_tiny}/documents.parquet'").fetchall()]
    rows = [(1000 - i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (1000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    token_files.write_token_files(docs, f"{workdir}/ids", MODEL, end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{workdir}/ids").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(MODEL)
    start = 0
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{workdir}/ids", MODEL, end_id=2)
    assert token_files.read_token_files(spark, f"{workdir}/ids").count() == 0
