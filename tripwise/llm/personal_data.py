"""Personal data in texts: fixed formats, and identifiers that turn up in the same contexts.

E-mail and IP addresses, payment cards and phone numbers have a format that a pattern can
check, and secrets are often assigned to a telling name (``token = "..."``). They seed a search for
other identifiers (account numbers, keys, passwords): the words and signs beside the seeds
become lexical patterns, patterns and identifier-like tokens score
each other in turns, and tokens that high-scoring patterns point at are reported too.

All positions count code points; ends are exclusive. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.text_columns import CHUNK, joined_spans, let, piece, running

# Formats of each kind. Possessive groups and checks of the character before keep the time
# of a search in proportion to the text, whatever it holds.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap tests that a text must pass to hold a kind at all.
SIGNS = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
SECRET_NAME = (r"(?:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|(?:api|access|auth|private|secret)[_-]?key)"
               r"[\"']?[\x20\t]{0,4}(?::=|=>|[:=])[\x20\t]{0,4}[\"']")
SECRET = rf"(?i)(?<=[\"'])(?<={SECRET_NAME})[^\"'\s]{{2,}}+(?=[\"'])"
IDENTIFIER = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]++"
# What is searched for, in the order of ``rank``.
PATTERNS = FORMATS | {"secret": SECRET, "identifier": IDENTIFIER}
SIGNS |= {"secret": f"(?i){SECRET_NAME}", "identifier": "[0-9]"}
RANK = {kind: rank for rank, kind in enumerate(PATTERNS)}
PATTERNS_A_PLACE = 4
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def located(text: Column, kinds: Iterable[str]) -> Column:
    """All matches of the patterns of some kinds with their places, from the lengths of what lies between."""
    def parts(kind: str) -> Column:
        found = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                             F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("match"))
        return F.when(text.rlike(SIGNS[kind]), found).otherwise(F.array().cast("array<struct<gap:string,match:string>>"))

    def spans(search: Column) -> Column:
        lengths = F.transform(search["parts"], lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0)))
        placed = F.arrays_zip(search["parts"].alias("part"), running(lengths, lambda a, b: a + b).alias("end"))
        return F.transform(placed, lambda x: F.struct(
            (x["end"] - F.length(x["part"]["match"])).alias("start"), search["rank"].alias("rank"), x["end"].alias("end"),
            search["kind"].alias("kind"), x["part"]["match"].alias("value")))

    searches = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(RANK[kind]).alias("rank"), parts(kind).alias("parts"))
                         for kind in kinds])
    return F.filter(F.flatten(F.transform(searches, spans)), lambda s: s["value"].isNotNull()).cast(SPAN)


def luhn_valid(digits: Column) -> Column:
    """From the right, every second digit counts double, and the sum must end in 0."""
    def weight(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), weight),
                        F.lit(0), lambda acc, x: acc + x)
    return total % 10 == 0


def passes(span: Column) -> Column:
    """Whether a match is valid for its kind."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(span["kind"] == "card", F.length(digits).between(14, 19) & luhn_valid(digits))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(True))


def format_spans(text: Column) -> Column:
    """Spans of the four fixed formats."""
    return F.filter(located(text, FORMATS), passes)


def apart(spans: Column, found: Column) -> Column:
    """Those of the ``spans``, none of which overlap each other, that overlap no ``found`` span.

    In the order of their starts, a span is free if all found ones before it have ended and
    the next one starts behind it.
    """
    def free(both: Column) -> Column:
        ends = running(F.transform(both, lambda x: F.when(x["found"], x["span"]["end"]).otherwise(0)), F.greatest)
        return let(ends, lambda reach: F.filter(both, lambda x, i: (
            ~x["found"] & (F.get(reach, i) <= x["span"]["start"])
            & F.coalesce(~F.get(both, i + 1)["found"] | (F.get(both, i + 1)["span"]["start"] >= x["span"]["end"]), F.lit(True)))))

    def marked(array: Column, is_found: bool) -> Column:
        return F.transform(array, lambda s: F.struct(s.alias("span"), F.lit(is_found).alias("found")))

    both = F.sort_array(F.concat(marked(spans, False), marked(found, True)))
    return F.transform(let(both, free), lambda x: x["span"])


def contexts(chunks: Column, span: Column) -> Column:
    """The lexical patterns of a span: on each side the next word, and the next three words or signs."""
    before = piece(chunks, F.greatest(span["start"] - 40, F.lit(0)), F.least(span["start"], F.lit(40)))
    after = piece(chunks, span["end"], F.lit(40))
    unit = r"(?:[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s])"
    return F.filter(F.array(*[F.concat(F.lit(side), F.lower(F.regexp_extract(near, pattern, 1))) for side, near, pattern in (
        ("after ", before, r"(\S+)\s*$"), ("before ", after, r"^\s*(\S+)"),
        ("after three ", before, rf"({unit}\s*{unit}\s*{unit})\s*$"),
        ("before three ", after, rf"^\s*({unit}\s*{unit}\s*{unit})"))]), lambda pattern: ~pattern.endswith(" "))


def trusted_identifiers(seen: DataFrame, rounds: int, least: float) -> DataFrame:
    """Identifier-like values that the patterns of known personal data point at.

    ``seen`` has a row for each ``value`` with ``known`` and its ``contexts``. In each round a
    pattern's score is the mean belief in its values (one doubtful value is added, so rare
    patterns stay low), and the belief in an unknown value is the chance that one of the patterns
    around it is right. A value that stands in several places, as common numbers do, gets the mean of
    them. Values below ``least`` don't support patterns in the next round.
    """
    doubt = F.sum(F.log(1 - F.col("score"))) * F.least(F.count("*"), F.lit(PATTERNS_A_PLACE)) / F.count("*")
    links = (seen.select("value", "known", F.explode("contexts").alias("pattern"))
             .groupBy("value", "pattern").agg(F.max("known").alias("known")).checkpoint())
    belief = links.select("value", "pattern", F.col("known").cast("double").alias("belief"))
    for _ in range(rounds):
        patterns = belief.groupBy("pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"))
        values = (links.where("NOT known").join(patterns, "pattern").groupBy("value")
                  .agg((1 - F.exp(doubt)).alias("belief")).where(F.col("belief") >= least))
        belief = links.join(values, "value", "left").select(
            "value", "pattern", F.when(F.col("known"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0))).alias("belief")
        ).checkpoint()
    return belief.join(links.where("NOT known").select("value").distinct(), "value", "left_semi").where(
        "belief > 0").select("value").distinct()


def find_personal_data(docs: DataFrame, *, rounds: int = 3, least: float = 0.8) -> DataFrame:
    """Find the personal data of every document.

    Returns ``doc_id``, ``text_hash``, ``base`` (spans of the fixed formats) and ``spans`` (those,
    assigned secrets and the discovered identifiers) for every row, repeated rows included.
    """
    text = F.coalesce("text", F.lit(""))
    marked = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
              .withColumn("valid", F.filter(located(F.col("text"), PATTERNS), passes))
              .withColumns({"base": F.filter("valid", lambda s: s["rank"] < len(FORMATS)),
                            "sure": F.filter("valid", lambda s: s["rank"] < RANK["identifier"])})
              .withColumn("likely", apart(F.filter("valid", lambda s: s["rank"] == RANK["identifier"]), F.col("sure")))
              .select("doc_id", "text_hash", "base", "sure", "likely", let(
                  F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda chunks: F.transform(
                      F.concat("sure", "likely"), lambda s: F.struct(
                          s["value"].alias("value"), (s["rank"] < RANK["identifier"]).alias("known"),
                          contexts(chunks, s).alias("contexts")))).alias("seen"))
              .checkpoint())
    rows = marked.withColumn("row", F.monotonically_increasing_id())  # the checkpoint fixes the order
    trusted = trusted_identifiers(marked.select(F.inline("seen")), rounds, least)
    more = (rows.select("row", F.explode("likely").alias("span"))
            .join(trusted, F.col("span.value") == F.col("value"), "left_semi")
            .groupBy("row").agg(F.collect_list("span").alias("more")))
    return rows.join(more, "row", "left").select("doc_id", "text_hash", "base", F.sort_array(F.concat(
        "sure", F.coalesce("more", F.array().cast(SPAN)))).alias("spans"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed-format spans and the list of all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMATS), F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Put the kind in brackets in place of each span; overlapping spans become one."""
    def replaced(ordered: Column, reach: Column, chunks: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(span["start"] >= done, F.concat(
                piece(chunks, done, span["start"] - done), F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

        end = F.element_at(reach, -1)
        return F.concat(F.array_join(F.transform(ordered, part), ""), piece(chunks, end, F.length(text) - end))

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), lambda ordered: let(
        running(F.transform(ordered, lambda s: s["end"]), F.greatest), lambda reach: let(
            F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)), lambda chunks: replaced(ordered, reach, chunks))))
    ).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all personal data in their texts replaced by its kind.

    Null texts stay null, repeated rows stay, and other columns may have any name.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    text = F.when(F.col("spans").isNotNull(), redact(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    return docs.select(F.struct("*").alias("doc")).join(found, same, "left").select(
        *[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
