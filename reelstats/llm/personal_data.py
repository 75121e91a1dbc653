"""Personal data in texts: fixed patterns, extended by contexts learnt from them.

E-mail addresses, IP addresses, card and phone numbers that match fixed patterns
are the seeds.  The two words before a seed form a context.  Contexts and the
values found in them make up a graph that is scored in turns: a context is as
reliable as its values known to be of one kind outweigh those that are not, and
unseen values that may be of that kind hardly count; a value is as
likely of that kind as the contexts that can be judged say on average.  Unseen
values are added to the spans where they stand in a reliable context, and
elsewhere if their other contexts do not speak against it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved

KINDS = ("email", "ip", "card", "phone")
#: Distinct values of one kind that a context needs before it counts.
LEAST_SEEDS = 5
#: Reliability from which contexts count and values are added.
CONFIDENT = 0.8
TURNS = 3
#: What an unseen value of a fitting form counts against a context, next to 1 for a value of another kind.
UNSEEN = 0.05
#: Characters of the longest valid e-mail address; other identifiers are shorter.
LONGEST = 320

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: What may be an identifier: a word with a digit or an at sign.
_CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
#: Neighbouring groups of digits, with brackets around some.
_GROUPS = re.compile(r"(?<![\w@.,+/#-])\(?[0-9]++(?:(?:\)[ ./-]?| - | ?\(|[ ./-])[0-9]++)++")
#: Numbers that name nobody: dates, decimals and grouped thousands.
_PLAIN = re.compile(r"(?:19|20)[0-9]{2}[-/.][0-9]{1,2}[-/.][0-9]{1,2}(?![0-9])|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2}(?![0-9])"
                    r"|[0-9]+[.,][0-9]+$|[0-9]{1,3}(?:,[0-9]{3})+")
_ADDRESS = re.compile(r"(?=.*[A-Za-z]).+(?:@|\.|[(\[{]at[)\]}]).", re.I)
_IPV6 = re.compile(r"[0-9A-Fa-f:.]*(?:::|(?::[0-9A-Fa-f]+){7})[0-9A-Fa-f:.]*")
_EDGES = "\"'()[]{}<>.,;:!?"
#: Characters searched at first for the words before a value.
_CONTEXT_CHARS = 80

Span = tuple[int, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def fixed_spans(text: str) -> list[Span]:
    """Kind number, start and end of every match of the fixed patterns, in order."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text)
                  if all(len(n := p.lstrip("0")) < 3 or len(n) == 3 and n <= "255" for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _context(text: str, start: int) -> str:
    chars = _CONTEXT_CHARS
    while start > chars and len(text[start - chars : start].split()) < 3:  # the first word may be cut
        chars *= 4
    return " ".join(text[max(0, start - chars) : start].lower().split()[-2:])


def possible_kinds(value: str) -> int:
    """Kinds that an unseen value may be of by its form, as bits."""
    if len(value) > LONGEST:
        return 0
    if _IPV6.fullmatch(value):
        return 1 << 1
    digits = sum(map(str.isdigit, value))
    if digits >= 7 and sum(map(str.isalpha, value)) <= 4 and "@" not in value:
        return 0 if _PLAIN.match(value) else (12 <= digits <= 19) << 2 | (digits <= 15) << 3
    return int(bool(_ADDRESS.match(value)))


def _grouped_numbers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of numbers written in groups, between the stretches that are taken."""
    at = 0
    for start, end in [*taken, (len(text), len(text))]:
        for m in _GROUPS.finditer(text, at, max(at, start)):
            whole = not (text[m.end() : m.end() + 1].isalnum() or text[m.end() : m.end() + 1] == "@")
            if whole and possible_kinds(m[0]):
                yield m.start() + (m[0][0] == "(" and ")" not in m[0]), m.end()
        at = max(at, end)


def candidates(text: str, spans: list[Span]) -> Iterator[tuple[int | None, int, int, str, str, int]]:
    """Kind (None: unknown), start, end, value, context and possible kinds of what may be an identifier."""
    for kind, start, end in spans:
        yield kind, start, end, text[start:end], _context(text, start), 1 << kind
    taken = sorted((start, end) for _, start, end in spans)
    if _DIGIT.search(text):
        groups = list(_grouped_numbers(text, taken))
        for start, end in groups:
            yield None, start, end, text[start:end], _context(text, start), possible_kinds(text[start:end])
        taken = sorted(taken + groups)
    at = 0
    for m in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        word = m[0].strip(_EDGES)
        if word and not (at < len(taken) and taken[at][0] < m.end()):
            start = m.start() + m[0].index(word)
            yield None, start, start + len(word), word, _context(text, m.start()), possible_kinds(word)


_SPANS = "array<struct<kind:int,start:int,end:int>>"
_FOUND = "array<struct<kind:int,start:int,end:int,value:string,context:string,fits:int>>"


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    full = [*span, ("value", pa.string()), ("context", pa.string()), ("fits", pa.int32())]
    names = [name for name, _ in full]
    for batch in batches:
        base, found = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = fixed_spans(text)
            base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            found.append([dict(zip(names, c)) for c in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(base, pa.list_(pa.struct(span))),
            pa.array(found, pa.list_(pa.struct(full))),
        ], ["doc_id", "base", "found"])


def learnt_spans(found: DataFrame) -> DataFrame:
    """Spans that reliable contexts add: ``doc_id``, ``kind``, ``start``, ``end``.

    ``found`` has a row per possible identifier: ``doc_id``, ``kind`` (null unless
    a fixed pattern matched), ``start``, ``end``, ``value``, ``context`` and ``fits``
    (see ``possible_kinds``).
    """
    def fitting(kind: str) -> Column:
        return F.getbit("fits", F.col(kind)) == 1

    pairs = saved(found.where("context != ''").groupBy("context", "value")
                  .agg(F.max("kind").alias("kind"), F.max("fits").alias("fits")),
                  "identifier-contexts")
    scores = pairs.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    seeds = scores.select("value", F.col("kind").alias("seed_kind"))
    unseen = [F.count_if(F.col("kind").isNull() & (F.getbit("fits", F.lit(k)) == 1)) for k in range(len(KINDS))]
    others = [F.count_if(F.getbit("fits", F.lit(k)) == 0) for k in range(len(KINDS))]
    sizes = (pairs.groupBy("context").agg(F.count("*").alias("n_values"),
                                          F.array(*[o + UNSEEN * u for o, u in zip(others, unseen)]).alias("against"))
             .where(F.col("n_values") >= LEAST_SEEDS))
    edges = pairs.select("context", "value", "fits")
    # Contexts with few values say nothing for or against a value.
    judged = saved(edges.join(sizes, "context").groupBy("value").agg(F.count("*").alias("n_contexts")), "identifier-values")
    for _ in range(TURNS):
        contexts = (edges.join(scores, "value").groupBy("context", "kind")
                    .agg(F.sum("score").alias("known"), F.count("*").alias("support"))
                    .where(F.col("support") >= LEAST_SEEDS).join(sizes, "context")
                    .withColumn("trust", F.col("known") / (F.col("known") + F.col("against")[F.col("kind")] + 1))
                    .where(F.col("trust") >= CONFIDENT).select("context", "kind", "trust"))
        learnt = (edges.join(contexts, "context").where(fitting("kind")).join(seeds, "value", "left_anti")
                  .groupBy("value", "kind").agg(F.sum("trust").alias("trust")).join(judged, "value")
                  .select("value", "kind", (F.col("trust") / F.col("n_contexts")).alias("score")))
        scores = saved(seeds.select("value", F.col("seed_kind").alias("kind"), F.lit(1.0).alias("score"))
                       .unionByName(learnt), "identifier-scores")
    best = (scores.join(seeds, "value", "left_anti").where(F.col("score") >= CONFIDENT).groupBy("value")
            .agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("anywhere")))
    here = contexts.groupBy("context").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("here"))
    return (found.where("kind is null and fits > 0").join(here, "context", "left").join(best, "value", "left")
            .withColumn("kind", F.when(fitting("here"), F.col("here")).otherwise(F.col("anywhere")))
            .where("kind is not null").select("doc_id", "kind", "start", "end"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: ``doc_id``, ``base``, ``spans``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``base``
    has the matches of the fixed patterns and ``spans`` those and the learnt ones,
    as arrays of kind (number in ``KINDS``), start and end in code points, sorted.
    Null and empty texts have empty arrays, repeated rows with ids of their own are
    searched each for itself, and an empty table gives an empty result.
    """
    scanned = saved(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInArrow(_scan, f"doc_id long, base {_SPANS}, found {_FOUND}"), "identifiers")
    added = (learnt_spans(scanned.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    return scanned.join(added, "doc_id", "left").select(
        "doc_id", F.array_sort("base").alias("base"),
        F.array_sort(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as ``<email>``.

    Where spans overlap, their whole stretch goes.  All columns are kept.
    """
    spans = find_personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_doc_id"),
        F.array_sort(F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
        .alias("_spans"))
    tags = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        more = F.concat(done.text, F.substring(F.col("text"), done.at + 1, s.start - done.at), tags[s.kind])
        return F.struct(F.when(s.start >= done.at, more).otherwise(done.text).alias("text"),
                        F.greatest(done.at, s.end).alias("at"))

    replaced = F.aggregate("_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                           lambda done: F.concat(done.text, F.substring(F.col("text"), done.at + 1, F.length("text"))))
    joined = docs.join(spans, docs["doc_id"] == spans["_doc_id"], "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replaced)).select(docs.columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of fixed matches by kind, their digest, and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def as_text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))
