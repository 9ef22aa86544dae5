"""Quality of texts by the perplexity of a language model trained on trusted documents.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over words and
signs, one for each language. It keeps every n-gram of the trusted documents, so it grows with them and
stays a table that is spread over the cluster. The logarithm of a text's chance is a sum over
its n-grams: each adds what it is worth beyond the shorter n-gram, and what it leaves to
shorter ones as a context. So texts are scored by bringing their counted n-grams, packed into
blocks, together with the same part of the model.

A model knows its own training texts too well to set a limit by them. The trusted texts are therefore
dealt into two halves with a model each. A trusted text is scored by the model of the other half, any
other text by the mean of both.

Null texts count as empty; texts without a word have no perplexity and are kept.
A null language counts as the language "". Every row gives one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
TURN = 21  # bits by which a word's hash is turned for each word after it
WORD = re.compile(r"\w+|[^\w\s]")
START, END = "\n<", "\n>"  # no word holds a line break
WORDS_KEPT, ROWS_A_BATCH = 1_000_000, 1_000_000
PARTS_A_TASK = 8  # a part of the n-grams is held in memory while texts are scored


def text_key() -> Column:
    return F.xxhash64("lang", "text")


def half_of(key: Column) -> Column:
    """0 or 1; equal texts are in the same half."""
    return key.bitwiseAND(F.lit(1)).cast("int")


class WordHashes(dict):
    """Hashes of the words of one language, each worked out when first asked for."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh3_64_intdigest(lang)

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"), self.seed)
        return value


def word_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of the words of a text between ``ORDER - 1`` start marks and an end mark."""
    words = [START] * (ORDER - 1) + WORD.findall(text) + [END]
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all n-grams of a width; ``ngram`` gives the same for columns."""
    out = words[width - 1:].copy()
    for back in range(1, width):
        word = words[width - 1 - back:len(words) - back]
        out ^= word << np.uint64(TURN * back) | word >> np.uint64(64 - TURN * back)
    return out


def ngram(words: list[str]) -> Column:
    out = F.col(words[-1])
    for back, word in enumerate(reversed(words[:-1]), 1):
        out = out.bitwiseXOR(F.shiftleft(word, TURN * back).bitwiseOR(F.shiftrightunsigned(word, 64 - TURN * back)))
    return out


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``half``, the words ``w0``, ``w1``... of each longest n-gram, and its count ``n``."""
    names = [f"w{i}" for i in range(ORDER)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, WordHashes] = {}
        for batch in batches:
            for lang, text, half in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_hashes(text or "", hashes.setdefault(lang, WordHashes(lang)))
                _, first, n = np.unique(ngrams(words, ORDER), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(n), np.int32))),
                     pa.array(np.full(len(n), half, np.int32)),
                     *(pa.array(words[first + i].view(np.int64)) for i in range(ORDER)), pa.array(n)],
                    names=["lang", "half", *names, "n"])

    columns = ", ".join(f"{w} long" for w in names)
    return (docs.select("lang", "text", half_of(text_key())).mapInArrow(count, f"lang string, half int, {columns}, n long")
            .groupBy("lang", "half", *names).agg(F.sum("n").alias("n")))


def discounted(level: DataFrame) -> DataFrame:
    """Add the ``discount`` of each n-gram by its count, and the number ``size`` of n-grams of its model."""
    often = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]
    base = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1))
    discounts = level.groupBy("lang", "half").agg(F.count("*").alias("size"), *often).select("lang", "half", "size", *[
        F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), F.coalesce(
            k - (k + 1) * base * F.col(f"n{k + 1}") / F.nullif(F.col(f"n{k}"), F.lit(0)), F.lit(k / 2)))).alias(f"d{k}")
        for k in (1, 2, 3)])
    discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    return level.join(F.broadcast(discounts), ["lang", "half"]).select(level["*"], "size", discount.alias("discount"))


def train(trusted_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The models: ``half``, ``gram`` and ``weight``; for each ``lang`` the weights ``unseen`` of any word by half.

    Weights are binary logarithms, and those of one n-gram add up; a half without texts has null in
    ``unseen``. Below the highest order, an n-gram counts once for each different word before it.
    """
    names = [f"w{i}" for i in range(ORDER)]
    levels = [count_ngrams(trusted_docs).checkpoint()]
    for i in range(1, ORDER):  # each level is read several times below
        levels.append(levels[-1].groupBy("lang", "half", *names[i:]).agg(F.count("*").alias("n")).checkpoint())

    share = (F.col("n") - F.col("discount")) / F.col("total")
    words = discounted(levels[-1])
    totals = words.groupBy("lang", "half").agg(F.sum("n").alias("total"), (
        F.sum("discount") / F.sum("n") / (F.first("size") + 1)).alias("least"))
    chances = words.join(F.broadcast(totals), ["lang", "half"]).select(
        "half", F.col(names[-1]).alias("gram"), (share + F.col("least")).alias("chance"),
        F.log2(1 + share / F.col("least")).alias("weight"))
    weights = chances.drop("chance")
    for i in range(ORDER - 2, -1, -1):
        grams = discounted(levels[i]).select(
            "half", ngram(names[i:]).alias("gram"), ngram(names[i:-1]).alias("context"),
            ngram(names[i + 1:]).alias("shorter"), "n", "discount")
        contexts = grams.groupBy("half", "context").agg(
            F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        left = F.col("rest") * F.col("chance")
        contexts = contexts.checkpoint()
        longer = (grams.join(contexts, ["half", "context"])
                  .join(chances.select("half", F.col("gram").alias("shorter"), "chance"), ["half", "shorter"])
                  .select("half", "gram", (share + left).alias("chance"), F.log2(1 + share / left).alias("weight")))
        if i:
            longer = longer.checkpoint()
        weights = weights.unionByName(longer.drop("chance")).unionByName(
            contexts.select("half", F.col("context").alias("gram"), F.log2("rest").alias("weight")))
        chances = longer

    return weights, totals.groupBy("lang").agg(F.array(*[
        F.sum(F.when(F.col("half") == half, F.log2("least"))) for half in (0, 1)]).alias("unseen"))


def text_ngrams(docs: DataFrame, parts: int) -> DataFrame:
    """The n-grams of all widths of each text, dealt into ``parts`` by the n-gram.

    A row holds arrays, as bytes, for many texts: ``keys`` of the texts, ``grams``, and as ``shares`` how often
    each stands there for a word of the text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, WordHashes] = {}
        ready, size = [], 0

        def rows() -> pa.RecordBatch:
            keys, grams, shares = map(np.concatenate, zip(*ready))
            part = grams.view(np.int64) % parts
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *[
                pa.array([x.tobytes() for x in np.split(column[order], first[1:])], pa.binary())
                for column in (keys, grams, shares)]], names=["part", "keys", "grams", "shares"])

        for batch in batches:
            for lang, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                words = word_hashes(text or "", hashes.setdefault(lang, WordHashes(lang)))
                # Before the first word, each width has one start mark or run of them as a context.
                grams, n = np.unique(np.concatenate([
                    ngrams(words[ORDER - 1 - min(width, ORDER - 1):], width) for width in range(1, ORDER + 1)]),
                    return_counts=True)
                ready.append((np.full(len(n), key, np.int64), grams, (n / (len(words) - ORDER + 1)).astype(np.float32)))
                size += len(n)
                if size >= ROWS_A_BATCH:
                    yield rows()
                    ready, size = [], 0
        if ready:
            yield rows()

    return docs.select("lang", "text", text_key()).mapInArrow(
        count, "part int, keys binary, grams binary, shares binary")


def weigh(texts: pa.Table, model: pa.Table) -> pa.Table:
    """Sum the weights of the n-grams of one part by text, for the model of each half."""
    half, gram, weight = (model[name].to_numpy() for name in ("half", "gram", "weight"))
    known, place = np.unique(gram, return_inverse=True)
    weights = [np.bincount(place, np.where(half == h, weight, 0), len(known)) for h in (0, 1)]
    sums = [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if not len(known):
        texts = texts.slice(0, 0)
    for keys, grams, shares in zip(*(texts[name].to_pylist() for name in ("keys", "grams", "shares"))):
        grams = np.frombuffer(grams, np.int64)
        at = np.searchsorted(known, grams)
        at[at == len(known)] = 0
        hit = np.flatnonzero(known[at] == grams)
        if not len(hit):
            continue
        found, text = np.unique(np.frombuffer(keys, np.int64)[hit], return_inverse=True)
        share = np.frombuffer(shares, np.float32)[hit]
        sums.append((found, *[np.bincount(text, share * w[at[hit]], len(found)) for w in weights]))
    return pa.table(dict(zip(("key", "sum0", "sum1"), map(np.concatenate, zip(*sums)))))


def mean_bits(docs: DataFrame, model: DataFrame, languages: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``half`` and the ``bits`` a word by each half's model, null where there is none."""
    known = docs.join(F.broadcast(languages), "lang", "left_semi").where(r"text RLIKE '\\S'")
    copies = known.groupBy(text_key().alias("key")).agg(F.count("*").alias("copies"))
    parts = PARTS_A_TASK * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = (text_ngrams(known, parts).groupBy("part")
            .cogroup(model.groupBy(F.pmod("gram", F.lit(parts)).cast("int").alias("part")))
            .applyInArrow(weigh, "key long, sum0 double, sum1 double")
            .groupBy("key").agg(F.sum("sum0").alias("sum0"), F.sum("sum1").alias("sum1")))
    bits = [-F.col("unseen")[half] - F.coalesce(f"sum{half}", F.lit(0.0)) / F.col("copies") for half in (0, 1)]
    return (docs.select("doc_id", "lang", text_key().alias("key"))
            .join(copies.join(sums, "key", "left"), "key", "left").join(F.broadcast(languages), "lang", "left")
            .select("doc_id", "lang", half_of(F.col("key")).alias("half"), F.array(*bits).alias("bits")))


def judge_perplexity(docs: DataFrame, trusted_ids: DataFrame, *, quantile: float = 0.99) -> DataFrame:
    """Perplexity a word of every document, and whether it is about as low as that of trusted text.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept``. The limit of a language is
    the ``quantile`` of its trusted documents. Documents of a language with fewer than
    two different trusted texts may have no limit, and are then kept.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    trusted = trusted_ids.select("doc_id").distinct()
    bits = mean_bits(texts, *train(texts.join(trusted, "doc_id", "left_semi")))
    other, both = F.get("bits", 1 - F.col("half")), [F.col("bits")[half] for half in (0, 1)]
    mean = (F.coalesce(*both) + F.coalesce(*reversed(both))) / 2
    scored = bits.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left").select(
        "doc_id", "lang", "trusted", F.pow(F.lit(2.0), F.when(F.col("trusted"), other).otherwise(mean)).alias("perplexity")
    ).checkpoint()
    limits = scored.where("trusted").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", "limit",
        F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept"))
