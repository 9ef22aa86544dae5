"""Spans of fixed formats against Python's own pattern search. All data here is made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tripwise.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def test_fixed_formats(spark):
    texts = [None, "", "a@b.com_x@c.org.", "é😀 me+1@mail.example.com, 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (555) 555-0100. or +44 20 7946 0018",
             "@@ a@b a@b. x@y.z@w.v 0010.1.1.0255", "+12 3", "0" * 16, "1 " * 3000, "9" * 20_000, "x" * 200_000,
             "a." * 5000 + "@b.co", "+1.555.555.0100@x.io 4111111111111111@q.example"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2, texts[2], "x"), (None, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs).select(
        "doc_id", personal_data.joined_spans(F.col("base")).alias("base")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, ",".join(expected(t)))) for i, t, _ in rows)


def test_known_contexts_reveal_other_identifiers(spark):
    rows = [(i, f"please contact user{i}@mail.example.com today about the mill") for i in range(40)]
    rows += [(100, "please contact QX77-8812-KLMN-03 today about the mill"),
             (101, "the engine serial-no 99-12345-ABCDEF-7 was cast in iron")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in personal_data.summarise(found).collect()}
    assert spans[100] == "identifier:15:32" and spans[101] == ""


def test_assigned_secrets_and_their_contexts(spark):
    """The keys are digests made up for the test."""
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    rows = [(i, f'log in with {"TOKEN" if i % 2 else "token"} = "{key}" for the mill') for i, key in enumerate(keys)]
    rows += [(100, 'log in with badge "QX77-8812-KLMN" for the mill'), (101, 'the token = "x" and a token of 1912')]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in personal_data.summarise(found).collect()}
    assert spans == {i: "secret:21:61" for i in range(40)} | {100: "identifier:19:33", 101: ""}


def test_redaction(spark):
    docs = spark.createDataFrame([("é a@b.com, +1 555 555 0100!",), ("none",)], "text string")
    got = docs.select(personal_data.redact(F.col("text"), personal_data.format_spans(F.col("text")))).collect()
    assert [r[0] for r in got] == ["é [EMAIL], [PHONE]!", "none"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.summarise(personal_data.find_personal_data(docs)).count() == 0


def test_short_identifiers_beside_known_contexts(spark):
    """Scores decide, not length. Common numbers stand in many places, few of them telling."""
    rows = [(i, f"please contact user{i}@mail.example.com today about the mill built in {1900 + i % 7}") for i in range(40)]
    rows += [(50 + i, f"room {1900 + i % 7} has {i + 10} chairs and {i + 20} lamps") for i in range(40)]
    rows += [(100, "please contact 123-45-6789 today about the mill"), (101, 'a password: "ab12" on a note')]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in personal_data.summarise(found).collect()}
    assert spans[100] == "identifier:15:26" and spans[101] == "secret:13:17"
    assert all(spans[i].startswith("email:15:") and "," not in spans[i] for i in range(40))
    assert not any(spans[50 + i] for i in range(40))


def test_a_log_with_very_many_addresses(spark):
    n = 100_000
    text = " ".join(f"10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).select(
        F.size("base").alias("n"), personal_data.joined_spans(F.col("base")).alias("base")).first()
    assert row.n == n and row.base == ",".join(expected(text))
    redacted = docs.select(personal_data.redact(F.col("text"), personal_data.format_spans(F.col("text")))).first()[0]
    assert redacted == " ".join(["[IP]"] * n)


def test_redacted_documents_keep_their_columns(spark):
    rows = [(1, "write to a@b.com", "s", 5), (1, "write to a@b.com", "s", 5), (None, "c@d.org", "t", None), (2, None, "u", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, found_id int")
    got = personal_data.redact_documents(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, "write to [EMAIL]", "s", 5), (1, "write to [EMAIL]", "s", 5), (None, "[EMAIL]", "t", None), (2, None, "u", 1)]))
