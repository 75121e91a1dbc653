"""Personal data, languages, mixtures and archives on rows made up for the tests."""

import hashlib
import io
import math
import random
import re

import corpus_pipeline
from reelstats.llm import language_id, mixing, personal_data, warc

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_matches(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn % 10 == 0 or kind == 3 and 8 <= len(digits) <= 15):
                yield kind, *m.span()


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("0123+@.- (a4") for _ in range(rng.randint(1, 40)))
        assert personal_data.fixed_spans(text) == list(plain_matches(text))


def test_very_long_numbers_and_words():
    long = "7" * 5000
    texts = [long, f"{long}.1.1.1", f"1.{'0' * 5000}1.2.{'0' * 5000}", f"+{long}", f"{long}@x.example", "0" * 5000 + "256.1.1.1"]
    for text in texts:
        assert personal_data.fixed_spans(text) == [
            (k, *m.span()) for k, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text)
            if k == 0 or k == 1 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    word = "w" * 300
    (found,) = personal_data.candidates(f"x {word} at a@b.example", personal_data.fixed_spans(f"x {word} at a@b.example"))
    assert found[4] == f"{word} at"
    assert personal_data._context("ab" * 100 + " 5", 201) == "ab" * 100


def test_repeated_rows_and_empty_tables_of_personal_data(spark):
    docs = spark.createDataFrame([(i, "7" * 5000 + " write to a@b.example", 1) for i in range(3)], "doc_id long, text string, base int")
    found = personal_data.find_personal_data(docs).collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(0, 5010, 5021)]] * 3
    assert [r.text for r in personal_data.redact(docs).collect()] == ["7" * 5000 + " write to <email>"] * 3
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0 == personal_data.redact(docs.limit(0)).count()


def test_contexts_find_and_redact_unseen_identifiers(spark):
    # Invented addresses; the last ones have a form that no fixed pattern knows.
    rows = [(i, f"Hello. write to user{i}@mail.example soon") for i in range(40)]
    rows += [(100, "please write to kim2(at)mail.example now"), (101, "room number 12"), (102, None), (103, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(rows) and found[100].base == [] and found[101].spans == [] == found[102].spans
    (span,) = found[100].spans
    assert dict(rows)[100][span.start : span.end] == "kim2(at)mail.example"
    clean = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert clean[100].text == "please write to <email> now" and clean[3].text == "Hello. write to <email> soon"
    assert (clean[101].text, clean[102].text, clean[103].text, clean[101].spans) == ("room number 12", None, "", "s")


def test_common_numbers_stay_whatever_context_they_were_seen_in(spark):
    # Invented phone numbers; 20000000 is an ordinary number that once follows the same words.
    texts = [f"call us at +1 212 555 {i:04}" for i in range(100)] + ["call us at 9", "call us at 20000000"]
    texts += [f"{a} than {n} {b}" for a in ("more", "less") for b in "xyz" for n in (9, 20000000, 3, 4, 5, 6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert clean[:100] == ["call us at <phone>"] * 100 and clean[100] == texts[100] and clean[102:] == texts[102:]


def test_numbers_in_groups_are_found_whole(spark):
    # Invented numbers; a third of the phone numbers have a national form.
    cards = [n for n in range(4000_0000_0000_0000, 4000_0000_0000_0200) if personal_data._passes_luhn(str(n))]
    known = [f"call us at +1 212 555 {i:04} today" for i in range(40)] + [f"card number {n} ok" for n in cards]
    unseen = [f"call us at (212) 555-{i:04} today" for i in range(18)] + ["call us at 020 7946 0187, today", "card number 3782 822463 10005 ok"]
    others = ["rows 12 13 14", "on 2020-01-02 5 people", "(212) 555", "call us at 5 pm"]
    docs = spark.createDataFrame(list(enumerate(known + unseen + others)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert clean[:40] + clean[60:78] == ["call us at <phone> today"] * 58
    assert clean[78:80] == ["call us at <phone>, today", "card number <card> ok"] and clean[80:] == others


def test_language_from_text_and_host(spark):
    # Two invented languages with letters of their own, and hosts that prefer one each.
    rng = random.Random(2)
    def words(letters, n):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    model = language_id.fit_trigrams([("aa", words("abcde", 2000)), ("bb", words("cdefg", 2000))])
    rows = [(i, words("abcde" if i % 2 else "cdefg", 30), None, "h1" if i % 2 else "h2") for i in range(200)]
    rows += [(1000, "cd", None, "h1"), (1001, "cd", None, "h2"), (1002, None, "aa", "h1"), (1003, "", None, None),
             (1004, words("qxzjvkw", 200), None, None)]
    records = spark.createDataFrame([(*r, None, None) for r in rows],
                                    "doc_id long, text string, declared string, host string, domain string, suffix string")
    got = {r.doc_id: r.language for r in language_id.identify_languages(records, model).collect()}
    assert all(got[i] == ("aa" if i % 2 else "bb") for i in range(200))
    assert (got[1000], got[1001], got[1002], got[1003], got[1004]) == ("aa", "bb", None, None, None)


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language_id.fit_on_labelled(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 and lang is not null")
    found = language_id.identify_languages(language_id.document_records(held_out.withColumn("lang", held_out.lang.substr(1, 0))), model)
    right = found.join(held_out.select("doc_id", "lang"), "doc_id").where("language = lang").count()
    assert right >= 0.97 * held_out.count()


def test_texts_in_rare_unknown_or_unnamed_languages_stay(spark, monkeypatch):
    # Invented languages with letters of their own; the rare one comes last.
    monkeypatch.setattr(language_id, "FIT_DOCS", 50)
    rng = random.Random(3)
    def words(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, words("abcde"), "aa") for i in range(400)] + [(400 + i, words("vwxyz"), "CC-x") for i in range(3)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, lang string, source string")
    model = language_id.fit_on_labelled(docs)
    assert model.languages == ("aa", "cc")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 403
    common = language_id.fit_on_labelled(docs.where("lang = 'aa'"))
    found = language_id.identify_languages(language_id.document_records(docs), common).where("doc_id >= 400")
    assert [r.language for r in found.collect()] == ["cc"] * 3
    unnamed = docs.withColumn("lang", language_id.F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unnamed, "").count() == 403


def test_mixture_stays_within_a_block_of_its_weights(spark):
    weights = {"a": 7, "b": 2, "c": 1, None: 3}
    rows = [(i, "abcd"[i % 4] if i % 9 else None, "t", "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot string")
    mixed = mixing.mix_sources(docs, weights, block_size=10, size=mixing.F.lit(1)).collect()
    assert sorted(r.doc.doc_id for r in mixed) == list(range(4000))
    names = {0: "a", 1: "b", 2: "c", 3: None}
    slots = {(r.slot, r["class"]) for r in mixed}
    assert len({s for s, _ in slots}) == len(slots)  # one block a slot
    taken = dict.fromkeys(names, 0)
    until = min(max(s for s, c in slots if c == k) for k in names)  # while every source has blocks
    for slot, kind in sorted(slots):
        if slot > until:
            break
        taken[kind] += 1
        assert all(abs(taken[k] - (slot + 1) * weights[names[k]] / 13) < 1 for k in names)
    assert mixing.in_mixed_order(docs, weights).columns == docs.columns
    assert math.isclose(sum(mixing.source_weights(docs).values()), 1000, rel_tol=0.01)


def test_any_number_of_small_sources_gets_its_share(spark):
    # Weights by the root of the size: 400 times 2, 100 times 8, and 100.
    sources = [f"small{i}" for i in range(400) for _ in range(4)] + [f"medium{i}" for i in range(100) for _ in range(64)]
    docs = spark.createDataFrame(list(enumerate(sources + ["large"] * 10_000)), "doc_id long, source string")
    weights = mixing.source_weights(docs)
    assert weights == {"large": 59, None: 941}
    mixed = mixing.mix_sources(docs, weights, block_size=5, size=mixing.F.lit(1))
    order = [r.kind for r in mixed.orderBy("slot", "position").select(mixing.F.regexp_extract("doc.source", "[a-z]+", 0).alias("kind")).collect()]
    assert len(order) == 18_000
    for kind, share in (("small", 800), ("medium", 800), ("large", 100)):
        assert math.isclose(order[:1700].count(kind), share, rel_tol=0.1)


def plain_schedule(weights):
    """Slots of one period: of the released blocks, the one with the earliest deadline."""
    total, turns, order = sum(weights), [0] * len(weights), []
    for slot in range(total):
        _, k = min((-(-(turns[i] + 1) * total // w), i) for i, w in enumerate(weights) if turns[i] * total // w <= slot)
        order.append((k, turns[k]))
        turns[k] += 1
    return order


def test_schedule_equals_a_plain_one(spark):
    rng = random.Random(8)
    for weights in ([1], [1] * 7, [5, 1], *([rng.randint(1, 40) for _ in range(rng.randint(2, 9))] for _ in range(6))):
        rows = mixing.period_schedule(spark, weights).orderBy("place").collect()
        assert [(r["class"], r.turn) for r in rows] == plain_schedule(weights)
    assert [k for k, _ in plain_schedule([3] * 5)] == list(range(5)) * 3  # equal weights take turns


def test_levels_hold_every_band_with_its_share():
    rng = random.Random(9)
    rates = {b: 10 ** rng.uniform(-6, 6) for b in range(200)}
    levels, above = mixing.band_levels(rates), 1.0
    assert sorted(b for bands, _ in levels for b in bands) == list(range(200))
    for depth, (bands, weights) in enumerate(levels):
        assert len(weights) == len(bands) + (depth < len(levels) - 1)
        for b, w in zip(bands, weights):
            assert math.isclose(above * w / sum(weights), rates[b] / sum(rates.values()), rel_tol=0.06 * (depth + 1))
        above *= weights[-1] / sum(weights)


def test_ten_thousand_sources_stay_near_their_shares(spark):
    # Each source's documents, in the order of the mixture, must keep pace with its weight.
    sizes = {f"s{i}": 9 if i % 10 else 36 for i in range(10_000)}
    names = [s for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    mixed = mixing.mix_sources(docs, {None: 1}, block_size=3, size=mixing.F.lit(1))
    order = [r.source for r in mixed.orderBy("slot", "position").select("doc.source").collect()]
    assert len(order) == len(names)
    # Until the small sources run out, weights 3 and 6 of 33,000 in all: documents due at any point of the mixture.
    taken = dict.fromkeys(sizes, 0)
    for i, source in enumerate(order[:95_000]):
        taken[source] += 1
        if i % 5000 == 4999:
            assert all(abs(n - (i + 1) * sizes[s] ** 0.5 / 33_000) < 2 * 3 for s, n in taken.items())


def test_archives_round_trip(spark, tmp_path):
    long = "<p>page é</p>" * 200
    pages = [(1, "http://x.example/1", long), (5, "http://x.example/5", long), (9, None, long), (2, "http://x.example/\r\nA: b", "short"),
             (3, "u", "short"), (4, "u", None), (6, "u", "")] + [(100 + i, "u", f"page {i} " * 50) for i in range(50)]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    folder = str(tmp_path / "archives")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, folder), folder).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        revisit = page_id in (1, 5)
        assert (r.record_type, r.refers_to, r.error) == (("revisit", 9) if revisit else ("response", None)) + (None,)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if revisit else payload)


def test_damaged_records_are_reported():
    payload = b"hello"
    record = warc.build_record(1, "u", payload, hashlib.sha1(payload).hexdigest(), None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["error"] is None
    assert warc.parse_record(record[:-5])["error"] == "wrong Content-Length"
    assert warc.parse_record(record.replace(b"hello", b"jello"))["error"] == "wrong payload digest"
    assert warc.parse_record(b"junk")["error"] == "no WARC header"
    frame = warc.zstandard.ZstdCompressor().compress(record)
    assert [r["error"] for r in warc.read_records(io.BytesIO(frame * 2 + frame[:-9]))] == [None, None, "frame cut short"]


def test_reading_goes_on_after_damage():
    def frame(page_id, payload):
        digest = hashlib.sha1(payload).hexdigest()
        return warc.zstandard.ZstdCompressor().compress(warc.build_record(page_id, "u", payload, digest, None, "2020-01-01T00:00:00Z"))
    rng = random.Random(7)
    frames = [frame(i, rng.randbytes(40_000)) for i in range(6)]
    for damaged in ([frames[1][:200], frames[3][:10] + bytes(50) + frames[3][60:]],  # cut short, and overwritten
                    [b"junk" * 20_000, frames[3][:4] + b"\xff" * 40]):
        data = frames[0] + damaged[0] + frames[2] + damaged[1] + frames[4] + frames[5]
        got = list(warc.read_records(io.BytesIO(data)))
        assert [r["page_id"] for r in got if r["error"] is None] == [0, 2, 4, 5]
        assert sum(r["error"] is not None for r in got) == 2
