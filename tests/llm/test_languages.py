"""Languages against a plain version of Bayes' rule, texts in unlabelled languages, and noise."""

import math
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from reelstats.llm import language_id
from reelstats.llm.language_id import identify_languages

SCHEMA = "doc_id long, text string, declared string, host string, domain string, suffix string, row int, counts string"

# Ordinary sentences written for the test, in languages that no row is labelled with.
FOREIGN = [
    "Вчера вечером мы долго гуляли по берегу реки и говорили о том, как быстро проходит лето. Потом начался дождь.",
    "Χθες το βράδυ περπατήσαμε για πολλή ώρα δίπλα στο ποτάμι και μιλήσαμε για το πόσο γρήγορα περνάει το καλοκαίρι.",
    "昨天晚上我们在河边走了很久，谈到夏天过得多么快。后来开始下雨，我们不得不比原来打算的更早回家。",
    "Как дела?",
]


def words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))


def plain_languages(rows, model):
    """Language and confidence of each (text, declared, host, domain, suffix), one text at a time."""
    names, n = [*model.languages, None], len(model.languages) + 1

    def shares(logs):
        powers = [math.exp(x - max(logs)) for x in logs]
        return [p / sum(powers) for p in powers]

    logs = [[float(x) * language_id.TRIGRAM_WEIGHT for x in model.scores([text])[0]] for text, *_ in rows]
    own = [shares(x) for x in logs]
    guesses = [names[max(range(n), key=o.__getitem__)] for o in own]
    levels = defaultdict(lambda: [0.0] * n)
    for o, (_, _, *place) in zip(own, rows):
        for level in (tuple(place), tuple(place[1:]), tuple(place[2:]), ()):
            levels[level] = [a + b for a, b in zip(levels[level], o)]
    known = [(g, r[1]) for g, r in zip(guesses, rows) if r[1] in model.languages]
    trust = (sum(g == d for g, d in known) + 1) / (len(known) + 2)
    for x, o, (_, declared, *place) in zip(logs, own, rows):
        prior = [1 / n] * n
        for level in ((), tuple(place[2:]), tuple(place[1:]), tuple(place)):
            seen = [max(0.0, c - s) for c, s in zip(levels[level], o)] if len(level) == 3 else levels[level]
            prior = [(c + language_id.PRIOR_TEXTS * p) / (sum(seen) + language_id.PRIOR_TEXTS) for c, p in zip(seen, prior)]
        total = [a + math.log(p) for a, p in zip(x, prior)]
        if declared in model.languages:
            total = [t if name is None else t + math.log(trust if name == declared else (1 - trust) / (n - 2))
                     for t, name in zip(total, names)]
        posterior = shares(total)
        yield names[posterior.index(max(posterior))], max(posterior)


@pytest.mark.parametrize("n_languages", [2, 20])
def test_equals_a_plain_version(spark, n_languages):
    rng = random.Random(n_languages)
    # Invented languages whose letters overlap, in texts too short to tell for sure.
    alphabets = {f"x{chr(97 + i)}": "".join(rng.sample("abcdefghijklmnop", 6)) for i in range(n_languages)}
    model = language_id.fit_trigrams([(k, words(rng, v, 800)) for k, v in alphabets.items()])
    assert model.languages == tuple(alphabets)
    rows = []
    for _ in range(400):
        host, language = rng.randint(0, 9), rng.choice(list(alphabets))
        rows.append((words(rng, alphabets[language], rng.randint(1, 3)), rng.choice([language, "xa", "", ""]),
                     f"h{host}", f"d{host // 2}", f"s{host // 4}"))
    rows += [rows[0]] * 5
    df = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in identify_languages(df, model).collect()}
    assert got[0].row == 1 and got[0].counts == "x" and len(got) == len(rows)
    for i, (language, confidence) in enumerate(plain_languages(rows, model)):
        assert math.isclose(got[i].confidence, confidence, rel_tol=1e-6)
        assert got[i].language == language or confidence < 0.6 and language is None


def test_unlabelled_languages_stay_and_noise_goes(spark, tiny_dir):
    rng = random.Random(4)
    noise = [words(rng, "abcdefghijklmnopqrstuvwxyz", 100), words(rng, "бвгджзклмнпрст", 60), "★☆♦♣ ★★☆☆ ♦♦♣♣ ★☆♦♣", " ", None]
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    added = spark.createDataFrame([(10**9 + i, t, None, "s", 1) for i, t in enumerate(FOREIGN + noise)],
                                  "doc_id long, text string, lang string, source string, n_chars long").select(docs.columns)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(added), tiny_dir)
    assert sorted(r.doc_id for r in kept.where("doc_id >= 1000000000").collect()) == [10**9 + i for i in range(len(FOREIGN))]
    assert kept.where("doc_id < 1000000000").count() == docs.where("length(trim(text)) > 0").count()


def test_empty_table_and_very_long_text(spark):
    rng = random.Random(5)
    model = language_id.fit_trigrams([("aa", words(rng, "abcde", 500)), ("bb", words(rng, "vwxyz", 500))])
    df = spark.createDataFrame([(1, words(rng, "vwxyz", 300_000), None, None, None, None, 1, None)], SCHEMA)
    assert [r.language for r in identify_languages(df, model).collect()] == ["bb"]
    assert identify_languages(df.limit(0), model).count() == 0


def test_most_frequent_codes_are_fitted(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    rng = random.Random(6)
    rows = [(i, words(rng, "abcde", 50), ["aa", "bb", "aa", "bb", "bb", "cc"][i % 6]) for i in range(60)]
    model = language_id.fit_on_labelled(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "bb")
