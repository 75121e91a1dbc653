"""Language of texts from several kinds of evidence, combined by Bayes' rule.

The text's byte trigrams give a likelihood per language, and one for text in no
language.  The prior comes from where the text was found: the languages seen on
its host, smoothed by those of the host's domain, its address suffix and the
whole table, in this order.  A declared language (from markup or metadata)
counts as much as declarations agree with the texts overall.

A text that fits no known language is either in another one or noise.  In any
language some letters are far more frequent than others, in noise they are not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved, text_slices

#: Labelled documents of each language that the trigram model is fitted on, and characters taken of each,
#: from anywhere in the text.
FIT_DOCS = 4000
FIT_CHARS = 5000
#: Languages of the model, the most frequent ones; texts in others count as in a language it does not know.
MOST_LANGUAGES = 128
#: Trigrams overlap, so each counts for less than independent evidence would.
TRIGRAM_WEIGHT = 0.3
#: Texts that a level's parent counts for.
PRIOR_TEXTS = 10.0
NONE = "none"
#: Code of texts in a language that is neither known nor declared (ISO 639).
UNKNOWN = "und"
#: Times that each letter has to occur on average before equal frequencies count as noise.
LETTER_TIMES = 4

_BUCKETS = 1 << 16
_SPACE = 32
# Letters in lower case; digits, punctuation and white space all count as a gap.
_CODES = np.full(256, _SPACE, np.uint32)
_CODES[128:] = np.arange(128, 256)
_CODES[97:123] = _CODES[65:91] = np.arange(97, 123)


def trigram_buckets(data: bytes) -> np.ndarray:
    """Bucket of the trigram that starts at each byte but the last two."""
    c = _CODES[np.frombuffer(data, np.uint8)]
    return ((c[:-2] << np.uint32(16) | c[1:-1] << np.uint32(8) | c[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class TrigramModel:
    """Log likelihoods of trigram buckets: a row per language, the last for none."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Log likelihood of each text (row) in each language (column)."""
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        # Each text owns the trigrams from two gaps before it to its last character, and none of its neighbours'.
        buckets = trigram_buckets(b"  " + b"  ".join(encoded) + b"  ")
        starts = np.cumsum([0, *(len(e) + 2 for e in encoded)])[:-1]
        sums = np.stack([np.add.reduceat(w[buckets], starts) for w in self.weights], axis=1)
        return np.where(np.array([bool(e.strip()) for e in encoded])[:, None], sums, 0.0)


def has_uneven_letters(text: str) -> bool:
    """Whether the letters of a text are as unequally frequent as in a language, or too few to tell.

    Compares the chance of their counts under unknown frequencies (Dirichlet, 2)
    with that under equal ones.
    """
    counts = Counter(c for c in text.lower() if c.isalpha())
    n, k = counts.total(), len(counts)
    if n <= LETTER_TIMES * k:
        return n > 0
    uneven = math.lgamma(2 * k) - math.lgamma(n + 2 * k) + sum(math.lgamma(c + 2) for c in counts.values())
    return uneven > -n * math.log(k)


def count_trigrams(rows: Iterable[tuple[str, str]]) -> dict[str, np.ndarray]:
    """How often each bucket occurs in each language of (language, text) pairs."""
    counts: dict[str, np.ndarray] = {}
    for language, text in rows:
        seen = np.bincount(trigram_buckets(b"  " + text.encode("utf-8", "surrogatepass") + b"  "), minlength=_BUCKETS)
        counts[language] = counts.get(language, 0) + seen
    return counts


def fit_trigrams(rows: Iterable[tuple[str, str]]) -> TrigramModel:
    """Fit on (language, text) pairs."""
    return _fit(count_trigrams(rows))


def _fit(counts: dict[str, np.ndarray]) -> TrigramModel:
    languages = tuple(sorted(counts))
    weights = [np.log((counts[k] + 0.1) / (counts[k].sum() + 0.1 * _BUCKETS)) for k in languages]
    # Text in no language: every trigram of the printable ASCII letters and gap alike.
    weights.append(np.full(_BUCKETS, -3 * np.log(27.0)))
    return TrigramModel(languages, np.stack(weights))


def _code(declared: Column) -> Column:
    """Language code in lower case without region or script; empty if there is none."""
    code = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^[A-Za-z]+", 0))
    return F.when(code == NONE, "").otherwise(code)


def _count_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = ((r["language"], r["text"]) for batch in batches for r in batch.to_pylist())
    for language, counts in count_trigrams(pairs).items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
            ["language", "bucket", "n"])


def fit_on_labelled(docs: DataFrame) -> TrigramModel:
    """Fit on about ``FIT_DOCS`` random rows of each language in ``lang``.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``.  Languages with fewer rows are
    taken whole, so a rare one is not missing from the model.  Of more than
    ``MOST_LANGUAGES`` codes, the most frequent ones are fitted.
    """
    labelled = docs.select("doc_id", _code(F.col("lang")).alias("language"), "text").where("language != '' and text is not null")
    shares = labelled.groupBy("language").agg((F.lit(float(FIT_DOCS)) / F.count("*")).alias("share")) \
        .orderBy("share", "language").limit(MOST_LANGUAGES)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    first = 1 + F.pmod(F.xxhash64("doc_id", F.lit(6)), F.greatest(F.lit(1), F.length("text") - FIT_CHARS + 1)).cast("int")
    sample = (labelled.join(F.broadcast(shares), "language").where(drawn)  # at most MOST_LANGUAGES rows
              .select("language", F.substring(F.col("text"), first, F.lit(FIT_CHARS)).alias("text")))
    found = (sample.mapInArrow(_count_sample, "language string, bucket int, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = found["language"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(names.dictionary), _BUCKETS), np.int64)
    counts[names.indices.to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    return _fit(dict(zip(names.dictionary.to_pylist(), counts)))


def _rows_of(column: pa.Array, n: int) -> np.ndarray:
    """A list column without nulls, ``n`` values a row, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, n)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities from the logs of their proportions, row by row."""
    powers = np.exp(logs - logs.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _smoothed(counts: np.ndarray, parent: np.ndarray) -> np.ndarray:
    return (counts + PRIOR_TEXTS * parent) / (counts.sum(axis=1, keepdims=True) + PRIOR_TEXTS)


def _score(model: TrigramModel):
    numbers = {language: i for i, language in enumerate(model.languages)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, declared = batch.column("text").to_pylist(), batch.column("declared").to_pylist()
            for start, end in text_slices(texts):
                logs = model.scores(texts[start:end]) * TRIGRAM_WEIGHT
                own = _shares(logs)
                guess = own.argmax(axis=1)
                uneven = [g < len(numbers) or has_uneven_letters(t or "") for g, t in zip(guess, texts[start:end])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, end - start), _lists(logs), _lists(own), pa.array(guess, pa.int32()),
                     pa.array([numbers.get(d, -1) for d in declared[start:end]], pa.int32()), pa.array(uneven)],
                    ["row", "logs", "own", "guess", "declared_no", "uneven"])

    return run


def _smooth(n: int, keys: list[str]):
    """Adds the parent's ``prior`` to ``counts``, for levels with the given key columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prior = _smoothed(_rows_of(batch.column("counts"), n), _rows_of(batch.column("prior"), n))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), _lists(prior)], [*keys, "prior"])

    return run


def _combine(n: int, trust: float):
    """The most probable language from the text, its place and its declared language."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs, own, counts, prior = (_rows_of(batch.column(c), n) for c in ("logs", "own", "counts", "prior"))
            # A text is no evidence for itself.
            logs = logs + np.log(_smoothed(np.maximum(counts - own, 0), prior))
            declared = batch.column("declared_no").to_numpy()
            known = np.flatnonzero(declared >= 0)
            logs[known, : n - 1] += math.log((1 - trust) / max(1, n - 2))
            logs[known, declared[known]] += math.log(trust) - math.log((1 - trust) / max(1, n - 2))
            shares = _shares(logs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("guess"), batch.column("uneven"), pa.array(shares.argmax(axis=1), pa.int32()),
                 pa.array(shares.max(axis=1))], ["row", "guess", "uneven", "best", "confidence"])

    return run


def identify_languages(records: DataFrame, model: TrigramModel) -> DataFrame:
    """Most probable language of each record from all its evidence.

    ``records`` needs ``text``, ``declared`` (language code), ``host`` and ``domain``
    and ``suffix`` (the levels above the host), any of which may be null; its other
    columns are returned, with ``language``, ``confidence`` (its probability) and
    ``text_language`` (from the text alone).  A text that fits no language of the
    model gets the declared language if the model does not know that one, else
    ``UNKNOWN`` if its letters are as uneven as in a language or too few to tell;
    otherwise it is noise, and its language is null, as that of an empty text.
    Extra columns may have any other names; repeated rows are judged each for
    itself, and an empty table gives an empty result.
    """
    n = len(model.languages) + 1
    names = F.array(*[F.lit(x) for x in (*model.languages, NONE)])
    evidence = ("text", "declared", "host", "domain", "suffix")
    kept = [c for c in records.columns if c not in evidence]
    row = F.struct(F.struct(*[records[c] for c in kept], F.lit(0).alias("_")).alias("kept"), _code(F.col("declared")).alias("declared"),
                   *[F.coalesce(c, F.lit("")).alias(c) for c in evidence[2:]],
                   (F.length(F.trim(F.coalesce("text", F.lit("")))) > 0).alias("has_text"))
    rows = records.select(row.alias("row"), "text", _code(F.col("declared")).alias("declared"))
    row_type = rows.schema["row"].dataType.simpleString()
    scored = saved(rows.mapInArrow(_score(model), f"row {row_type}, logs array<double>, own array<double>, guess int, "
                                                  "declared_no int, uneven boolean"), "language-evidence")
    agree, declared = scored.where("declared_no >= 0 and row.has_text").agg(
        F.count_if(F.col("declared_no") == F.col("guess")), F.count("*")).first()

    def add_up(rows: DataFrame, *levels: str, counts: str = "counts") -> DataFrame:
        return rows.groupBy(*levels).agg(F.array(*[F.sum(F.col(counts)[i]) for i in range(n)]).alias("counts"))

    def smooth(level: DataFrame, *keys: str) -> DataFrame:
        return level.mapInArrow(_smooth(n, list(keys)), ", ".join(f"{k} string" for k in keys) + ", prior array<double>")

    texts = scored.where("row.has_text").select("row.host", "row.domain", "row.suffix", "own")
    hosts = saved(add_up(texts, "suffix", "domain", "host", counts="own"), "language-hosts")
    domains = add_up(hosts, "suffix", "domain")
    suffixes = add_up(domains, "suffix")
    overall = np.array([[x or 0.0 for x in add_up(suffixes).first()["counts"]]])
    top = F.array(*[F.lit(float(x)) for x in _smoothed(overall, np.full((1, n), 1 / n))[0]])
    suffix_priors = smooth(suffixes.withColumn("prior", top), "suffix")
    domain_priors = smooth(domains.join(suffix_priors, "suffix"), "suffix", "domain")
    hosts = hosts.join(domain_priors, ["suffix", "domain"]).select(
        *[F.col(c).alias(f"_{c}") for c in ("suffix", "domain", "host")], "counts", "prior")
    nothing = F.array_repeat(F.lit(0.0), n)
    joined = scored.join(hosts, (F.col("row.host") == F.col("_host")) & (F.col("row.domain") == F.col("_domain"))
                         & (F.col("row.suffix") == F.col("_suffix")), "left")
    found = joined.select("row", "logs", "own", "guess", "declared_no", "uneven", F.coalesce("counts", nothing).alias("counts"),
                          F.coalesce("prior", top).alias("prior")) \
        .mapInArrow(_combine(n, (agree + 1) / (declared + 2)),
                    f"row {row_type}, guess int, uneven boolean, best int, confidence double")
    foreign = (F.col("row.declared") != "") & ~F.col("row.declared").isin(*model.languages)
    language = (F.when(F.col("best") < n - 1, names[F.col("best")]).when(foreign, F.col("row.declared"))
                .when(F.col("uneven"), UNKNOWN))
    return found.select(*[F.col("row.kept")[c].alias(c) for c in kept], F.when(F.col("row.has_text"), language).alias("language"),
                        F.when(F.col("row.has_text"), F.col("confidence")).alias("confidence"),
                        F.when(F.col("row.has_text"), names[F.col("guess")]).alias("text_language"))


def document_records(docs: DataFrame) -> DataFrame:
    """Language evidence of documents: their text, declared ``lang`` and ``source``."""
    none = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), none.alias("domain"), none.alias("suffix"))


_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def _visible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [html if html is None else _HIDDEN.sub(" ", html) for html in batch.column("html").to_pylist()]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))


def page_records(pages: DataFrame) -> DataFrame:
    """Language evidence of web pages: visible text, ``lang`` of the markup, and address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    rows = pages.select(F.col("page_id").cast("long"), "html", declared.alias("declared"), host.alias("host"))
    return rows.mapInArrow(_visible, "page_id long, declared string, host string, text string").withColumns({
        "domain": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), "suffix": F.regexp_extract("host", r"([^.]+)$", 1)})


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and web page.

    One row each, with ``doc_id`` or ``page_id`` set, by a model fitted on labelled
    documents.
    """
    docs = read_table(spark, data_dir, "documents")
    records = document_records(docs).unionByName(page_records(read_table(spark, data_dir, "pages")), allowMissingColumns=True)
    return identify_languages(records, fit_on_labelled(docs))
