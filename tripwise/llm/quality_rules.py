"""Rule-based quality filter: repetition counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed word unigrams and bigrams are estimated, one from trusted
documents and one from the whole corpus. A document's score is the mean log ratio of its
n-grams, so that long and short texts compare. Documents that score far below what
trusted documents score are rejected.

Null texts count as empty. Every row gives one row, so repeated rows stay repeated; a row
without ``doc_id`` is judged like any other but never counts as trusted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.text_columns import WORD, let, words
from tripwise.session import new_work_dir

SYMBOLS = "#*$%&|<>"
SCORE_DIGITS = 4
BITMAPS, BITS = 2048, 32_768  # Spark's bitmaps have 32768 bits, so all of them take 8 MB
BITS_AN_ID = 4


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of each n-gram bucket, and the lowest score that is kept."""

    log_ratios: tuple[float, ...]
    threshold: float


def word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def ngrams(hashes: Column, width: int) -> Column:
    """A hash of each run of ``width`` neighbouring words; the last runs are cut short."""
    return F.transform(hashes, lambda h, i: F.xxhash64(
        h, *[F.get(hashes, i + k) for k in range(1, width)]))


def bucket(ngram: Column, buckets: int) -> Column:
    """``buckets`` is a power of two."""
    return ngram.bitwiseAND(F.lit(buckets - 1)).cast("int")


def mean_log_ratio(hashes: Column, log_ratios: tuple[float, ...]) -> Column:
    """Mean log ratio over the words and word pairs of a text; 0 for a text without words."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in log_ratios)), ",").cast("array<double>")

    def ratio(ngram: Column) -> Column:
        return F.get(table, bucket(ngram, len(log_ratios)))

    total = F.aggregate(F.transform(hashes, lambda h, i: ratio(h) + ratio(
        F.xxhash64(h, F.get(hashes, i + 1)))), F.lit(0.0), lambda acc, x: acc + x)
    return F.coalesce(total / F.nullif(2 * F.size(hashes), F.lit(0)), F.lit(0.0))


def bitmap_of(doc_id: Column) -> Column:
    return F.pmod(F.hash(doc_id.cast("string")), F.lit(BITMAPS))


def bits_of(doc_id: Column) -> Column:
    """The places of an id's bits in its bitmap."""
    return F.transform(F.array(*map(F.lit, range(BITS_AN_ID))), lambda k: F.pmod(
        F.xxhash64(doc_id.cast("string"), k), F.lit(BITS)))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``text`` of every row of ``docs`` whose ``doc_id`` is in ``ids``, written to the work area.

    A join with many ids would shuffle every text. Bitmaps of hashed ids have a fixed size and go to
    the texts instead. They let a few other documents pass, whose ids are then found exactly and taken out.
    """
    def written(rows: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(docs.sparkSession, purpose)
        rows.write.parquet(path)
        return docs.sparkSession.read.parquet(path)

    bitmaps = (ids.select(bitmap_of(F.col("doc_id")).alias("bitmap"), bits_of(F.col("doc_id")).alias("bits"))
               .repartition("bitmap").select("bitmap", F.explode("bits").alias("bit"))
               .groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("set_bits")))

    def is_set(bit: Column) -> Column:
        byte = F.substring("set_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1

    passed = written(docs.where("doc_id IS NOT NULL").select("doc_id", "text", bitmap_of(F.col("doc_id")).alias("bitmap"))
                     .join(F.broadcast(bitmaps), "bitmap").where(F.forall(bits_of(F.col("doc_id")), is_set))
                     .select("doc_id", "text"), "trusted-texts")
    others = written(passed.select("doc_id").join(ids, "doc_id", "left_anti").distinct(), "other-ids")
    return passed.join(others, "doc_id", "left_anti").select("text")


def fit_ratio_model(docs: DataFrame, trusted_ids: DataFrame, *, buckets: int = 8192,
                    deviations: float = 12.0, least_margin: float = 0.03, min_words: int = 50) -> RatioModel:
    """Estimate both multinomials from all documents and set the threshold.

    ``trusted_ids`` has a ``doc_id`` column; all of them define the trusted multinomial. The
    corpus multinomial counts every document. The threshold lies ``deviations`` median absolute
    deviations, and ``least_margin`` at least, below the median score of the trusted documents
    of ``min_words`` words or more; without such documents nothing is rejected. For the medians,
    scores are rounded to ``SCORE_DIGITS`` digits and counted, so that they need little room.
    """
    trusted_texts = texts_of(docs, trusted_ids.select("doc_id"))

    def count_buckets(texts: DataFrame) -> list[float]:
        hashes = texts.select(word_hashes(F.col("text")).alias("hashes"))
        counts = [1.0] * buckets
        for row in (hashes.select(F.explode(F.concat("hashes", ngrams(F.col("hashes"), 2))).alias("ngram"))
                    .groupBy(bucket(F.col("ngram"), buckets).alias("bucket")).agg(F.count("*").alias("n"))
                    .collect()):  # one row a bucket
            counts[row["bucket"]] += row["n"]
        return counts

    corpus, trusted = count_buckets(docs), count_buckets(trusted_texts)
    shift = math.log(sum(corpus) / sum(trusted))
    log_ratios = tuple(math.log(t / c) + shift for t, c in zip(trusted, corpus))

    scores = (trusted_texts.select(word_hashes(F.col("text")).alias("hashes"))
              .where(F.size("hashes") >= min_words)
              .groupBy(F.round(mean_log_ratio(F.col("hashes"), log_ratios), SCORE_DIGITS).alias("score"))
              .agg(F.count("*").alias("n")))
    centre = scores.agg(F.percentile("score", 0.5, F.col("n")).alias("median"),
                        F.collect_list(F.struct("score", "n")).alias("all"))
    spread = (centre.select("median", F.inline("all"))
              .groupBy("median").agg(F.percentile(F.abs(F.col("score") - F.col("median")), 0.5, F.col("n")).alias("mad"))
              .first())
    return RatioModel(log_ratios, float("-inf") if spread is None else
                      spread["median"] - max(least_margin, deviations * spread["mad"]))


def repeated_words(windows: Column, width: int) -> Column:
    """How many words lie in windows of ``width`` words that the text holds more than once."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == other["hash"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, F.get(ordered, k - 1))
                        | same(x, F.get(ordered, k + 1)))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, k: F.least(
            F.lit(width), F.coalesce(F.get(starts, k + 1) - at, F.lit(width)))),
            F.lit(0), lambda acc, n: acc + n)

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return let(F.sort_array(let(placed, lambda s: F.transform(repeated(s), lambda x: x["at"]))), covered)


def judged_rows(docs: DataFrame, model: RatioModel, *, min_words: int = 50,
                max_repeat_percent: int = 50) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its measures and verdict beside it.

    A filter on the verdict must also read ``fence`` (0 or more). Otherwise Spark moves the
    filter below the measures, and works their inputs out again for every word.
    """
    width = 3
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    windows = F.slice(ngrams(F.col("hashes"), width), 1,
                      F.greatest(F.size("hashes") - (width - 1), F.lit(0)))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"tokens": words(F.col("text")), "lines": lines})
            .select("row", F.length(F.array_join("tokens", "")).alias("word_chars"),
                    F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                    F.transform("tokens", lambda w: F.xxhash64(w)).alias("hashes"))
            .withColumn("windows", windows)
            .select("row", F.size("hashes").cast("long").alias("n_words"),
                    *[F.col(c).cast("long") for c in ("word_chars", "n_symbols", "n_dup_lines")],
                    F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0)
                    .otherwise(repeated_words(F.col("windows"), width))
                    .cast("long").alias("n_repeat_words"),
                    mean_log_ratio(F.col("hashes"), model.log_ratios).alias("score"),
                    F.monotonically_increasing_id().alias("fence"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold)))


def judge_quality(docs: DataFrame, model: RatioModel, **limits: int) -> DataFrame:
    """Measure and judge every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in repeated three-word
    windows), ``base_failed`` (too short or too repetitive), ``score`` and ``kept``. A null
    or empty text has no words and fails.
    """
    return judged_rows(docs.select("doc_id", "text"), model, **limits).select("row.doc_id", "*").drop("row", "fence")


def keep_good_documents(docs: DataFrame, model: RatioModel, **limits: int) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    return judged_rows(docs, model, **limits).where("kept AND fence >= 0").select("row.*")
