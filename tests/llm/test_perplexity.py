"""The joined Kneser-Ney weights against a recursive definition, and held-out documents."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from tripwise.llm import perplexity as px


def slow_chance(grams):
    """Modified Kneser-Ney chance of the last word of a tuple, defined recursively."""
    levels = {px.ORDER: Counter(grams)}
    for width in range(px.ORDER - 1, 0, -1):
        levels[width] = Counter(g[1:] for g in levels[width + 1])

    def chance(g):
        if not g:
            return 1 / (len(levels[1]) + 1)
        counts = levels[len(g)]
        n = [0, *(sum(v == k for v in counts.values()) for k in (1, 2, 3, 4))]
        y = n[1] / max(1, n[1] + 2 * n[2])
        d = [min(k - 0.1, max(0.1, k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k / 2)) for k in (1, 2, 3)]
        same = {k: v for k, v in counts.items() if k[:-1] == g[:-1]}
        if not same:
            return chance(g[1:])
        total = sum(same.values())
        own = counts[g] - d[min(counts[g], 3) - 1] if counts[g] else 0
        return own / total + sum(d[min(v, 3) - 1] for v in same.values()) / total * chance(g[1:])

    return chance


def trigrams(text):
    words = ["<", "<", *px.WORD.findall(text), ">"]
    return list(zip(words, words[1:], words[2:]))


def test_joined_weights_follow_the_definition(spark):
    trained = "the mill of the town, the river 12 AND the bridge; a mill and the rest of it " * 3 + "é"
    texts = [trained, "the mill of the river", "river the of mill the", "город и река", "the", trained, "the mill of the river"]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    got = px.mean_bits(docs, *px.train(docs.where("doc_id = 0"))).collect()
    chance = slow_chance(trigrams(trained))
    assert len(got) == len(texts)
    for row in got:
        bits = [b for b in row.bits if b is not None]
        assert bits == [pytest.approx(-np.mean([np.log2(chance(g)) for g in trigrams(texts[row.doc_id])]), rel=1e-5)]


def test_ngrams_travel_in_blocks(spark):
    """A row holds the n-grams of many texts in one part, and no n-gram is lost."""
    texts = [f"the mill {i} of the town {i % 7} and the river" for i in range(300)]
    docs = spark.createDataFrame([("x", t) for t in texts], "lang string, text string").coalesce(1)
    rows = px.text_ngrams(docs, 5).collect()
    assert sorted(r.part for r in rows) == [0, 1, 2, 3, 4]
    pairs = set()
    for row in rows:
        grams = np.frombuffer(row.grams, np.int64)
        assert set(grams % 5) == {row.part}
        pairs |= set(zip(np.frombuffer(row.keys, np.int64).tolist(), grams.tolist()))
    words = [["<", *px.WORD.findall(t), ">"] for t in texts]
    # The start mark, also doubled, is a context before the first word.
    assert len(pairs) == sum(len({*w}) + len({("<", "<"), *zip(w, w[1:])}) + len({*trigrams(t)})
                             for w, t in zip(words, texts))


def test_order_and_other_scripts_matter(spark):
    """Shuffled words and unknown words of a non-Latin script are less likely than known text."""
    known = "мельница у реки была построена в год большого наводнения"
    rows = [(i, "ru", f"{known} {i}") for i in range(20)]
    rows += [(100, "ru", known), (101, "ru", " ".join(sorted(known.split()))), (102, "ru", "щука жук"), (103, "ru", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    of = {r.doc_id: r.perplexity for r in px.judge_perplexity(docs, docs.where("doc_id < 20")).collect()}
    assert of[100] * 3 < min(of[101], of[102]) and of[103] is None


def test_held_out_documents(spark, tables_small):
    """Trained on half of the good documents, the model keeps the others and drops poor ones."""
    d = tables_small
    docs = spark.read.parquet(f"{d}/documents.parquet")
    train = spark.read.parquet(f"{d}/labels.parquet").where("quality = 1 AND doc_id % 2 = 0")
    kept = {r.doc_id: r.kept for r in px.judge_perplexity(docs, train).collect()}
    rows = duckdb.sql(f"SELECT doc_id, quality FROM '{d}/labels.parquet' JOIN '{d}/documents.parquet' USING (doc_id)"
                      " WHERE doc_id % 2 = 1 AND n_chars > 300").fetchall()
    good = [kept[i] for i, q in rows if q]
    poor = [kept[i] for i, q in rows if not q]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.1


def test_odd_rows(spark):
    rows = [(1, None, "some text here"), (None, "en", "text"), (2, "en", None), (2, "en", None), (3, "en", "a" * 10 ** 6)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    out = px.judge_perplexity(docs, docs.where("doc_id = 3"))
    assert out.count() == 5 and out.where("perplexity IS NULL AND NOT kept").count() == 0
    assert px.judge_perplexity(docs.limit(0), docs).count() == 0
