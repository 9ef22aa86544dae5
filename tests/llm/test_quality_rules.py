"""Quality measures against a plain Python count; the ratio must reject symbol noise."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrameWriter

from tripwise.llm import quality_rules

CLEAN = " ".join(f"the river town number {i} has a mill and a bridge" for i in range(12))
NOISE = " ".join(f"zx{i}q%%% ***" for i in range(60))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(spark):
    texts = [None, "", " \n\t", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x\nx\n\nx \nx",
             "é😀 b|<>\r\nb|<>", CLEAN, NOISE, "w " * 30_000, "a b c"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b c a b c", 7), (3, "one", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    trusted = spark.createDataFrame([(10,), (10,), (None,)], "doc_id long")
    model = quality_rules.fit_ratio_model(docs, trusted)
    got = sorted((tuple(r)[:6] for r in quality_rules.judge_quality(docs, model).collect()), key=str)
    assert got == sorted(((i, *expected(t)) for i, t, _ in rows), key=str)


def test_noise_goes_and_clean_text_stays(spark):
    rows = [(i, f"{CLEAN} tale {i}") for i in range(40)] + [(99, NOISE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    out = quality_rules.judge_quality(docs, quality_rules.fit_ratio_model(docs, trusted),
                                      max_repeat_percent=100)
    assert {r.doc_id for r in out.where("NOT kept").collect()} == {99}


def test_every_trusted_document_counts(spark):
    """If all documents are trusted, both multinomials are the same, however many there are."""
    docs = spark.range(20_500).selectExpr("id AS doc_id", "concat('tale ', id) AS text")
    assert set(quality_rules.fit_ratio_model(docs, docs.select("doc_id")).log_ratios) == {0.0}


def test_many_trusted_ids_leave_texts_in_place(spark, monkeypatch):
    """With more ids than Spark broadcasts, no text is shuffled, and the trusted texts are still exact."""
    plans, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    docs = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'even tale', 'odd') AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        ratios = quality_rules.fit_ratio_model(docs, docs.where("doc_id % 2 = 0").select("doc_id")).log_ratios
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans and not re.search(r"Exchange *\n(Input|Output) \[\d+\]: \[.*text#", "".join(plans))
    # The trusted texts hold none of the odd word and its last pair, the corpus 10,000 of each.
    assert sum(r < -5 for r in ratios) == 2


def test_ids_that_share_bits_are_told_apart(spark, monkeypatch):
    """With room for few bits every document passes the bitmaps; only trusted ones may count."""
    monkeypatch.setattr(quality_rules, "BITMAPS", 1)
    monkeypatch.setattr(quality_rules, "BITS", 8)
    docs = spark.createDataFrame([(i, f"tale {i}") for i in [*range(100), 7, None]], "doc_id int, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 100, 7), 0, None, 500]], "doc_id long")
    assert sorted(r.text for r in quality_rules.texts_of(docs, ids).collect()) == sorted(
        f"tale {i}" for i in [*range(0, 100, 7), 7])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = quality_rules.fit_ratio_model(docs, docs.select("doc_id"))
    assert quality_rules.judge_quality(docs, model).count() == 0
