"""Small made-up corpora for the scoring, cleaning and packing operators."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from touchline.llm import boilerplate, language, packing, quality, rules, toxicity

WORDS = {"en": "the and that with from this have which there would about their",
         "de": "der und nicht mit auch eine werden durch über können schon zwischen"}


def _text(rng, code, n):
    return " ".join(rng.choice(WORDS[code].split()) for _ in range(n))


def test_language_uses_text_and_then_metadata(spark, make_docs):
    rng = random.Random(1)
    codes = ["en", "de"] * 30
    texts = [_text(rng, c, 30) for c in codes] + [None, "", "12 34", "яблоко груша слива вишня " * 9]
    codes += ["de", "de", "de", None]
    docs = make_docs(texts, lang=codes, source=["a.example"] * len(texts), confidence=["x"] * len(texts))
    model = language.fit_languages(docs)
    found = language.identify_languages(docs, model, F.col("lang"), None, F.col("source"))
    got = [r.language for r in found.orderBy("doc_id").collect()]
    assert got == [*codes[:-1], language.UNKNOWN]
    assert language.identify_languages(docs.where("doc_id < 0"), model, F.col("lang")).count() == 0


def test_rare_languages_are_known_in_large_corpora(spark, make_docs):
    rng = random.Random(3)
    codes = ["en"] * 400 + ["de"] * 400 + ["fil"] * 3 + ["deu", "und"]
    # A made-up vocabulary stands for the rare language.
    words = WORDS | {"fil": "ang mga hindi kanyang ngunit siya nito kung saan", "deu": WORDS["de"], "und": WORDS["en"]}
    texts = [" ".join(rng.choice(words[c].split()) for _ in range(30)) for c in codes]
    docs = make_docs(texts, lang=codes)
    model = language.fit_languages(docs, rows=20)
    assert model.languages == ("de", "en", "fil", language.UNKNOWN)
    found = language.identify_languages(docs, model, F.col("lang")).where(language.in_known_language())
    assert [r.language for r in found.orderBy("doc_id").collect()] == [*codes[:-2], "de", "en"]


def test_languages_with_only_long_texts_are_known(make_docs):
    docs = make_docs(["der und nicht " * 20, "the and that " * 20], lang=["de", "en"])
    assert language.fit_languages(docs).languages == ("de", "en", language.UNKNOWN)


def test_page_parts(spark):
    html = '<!DOCTYPE html><HTML class="x" lang="de-AT"><script>var t="</p>";</script><p>Guten <b>Tag</b></p></html>'
    row = language.page_parts(spark.createDataFrame(
        [("https://m.site.example.org:80/a?b#c", html), (None, None)], "url string, html string")).collect()
    assert (row[0].host, row[0].suffix, row[0].declared) == ("m.site.example.org", "org", "de")
    assert row[0].text.split() == ["Guten", "Tag"] and row[1].host is None
    page = spark.createDataFrame([("http://a.example/", "<html lang='fil'>")], "url string, html string")
    assert language.page_parts(page).first().declared == "fil"


def test_boilerplate_is_relative_to_the_site(spark, make_docs):
    texts = [f"menu\nstory {i}\n\n menu " for i in range(20)] + [f"menu\nother {i}" if i == 0 else f"own {i}\nfoot"
                                                                 for i in range(20)]
    texts += ["story 1\ncopy"] * 30 + [None, "menu"]
    hosts = ["a"] * 20 + ["b"] * 20 + ["a"] * 30 + ["a", None]
    got = boilerplate.drop_boilerplate(make_docs(texts, source=hosts)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    assert [r.text for r in got[:20]] == [f"story {i}\n" for i in range(20)]
    assert got[20].text == texts[20] and got[21].text == "own 1"
    # Thirty copies of one page count once.
    assert got[45].text == texts[45] and (got[-2].text, got[-1].text) == (None, "menu")


def test_boilerplate_with_windows_line_ends(spark, make_docs):
    texts = [f"first {i}\r\n\r\nsecond {i}\r\nfoot\r\n\t\r\nlast {i}" for i in range(20)]
    got = boilerplate.drop_boilerplate(make_docs(texts, source=["a"] * 20)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [t.replace("foot\r\n", "") for t in texts]


def test_bucket_bounds_are_optimal():
    rng = random.Random(2)
    for _ in range(20):
        histogram = {x: rng.randrange(1, 9) for x in rng.sample(range(1, 60), 8)}
        cost = lambda bounds: sum(n * (min(b for b in bounds if b >= x) - x) for x, n in histogram.items())
        best = min(cost([*c, max(histogram)]) for c in combinations(sorted(histogram)[:-1], 2))
        bounds = packing.length_buckets(histogram, 3)
        assert len(bounds) <= 3 and cost(bounds) == best
    assert packing.length_buckets({}, 3) == []


def test_packing_keeps_every_text_whole(spark, make_docs, babble):
    texts = [None, "", "  ", " a\n b ", *[babble(n) + "\n" for n in range(1, 90, 3)], babble(333)]
    docs = make_docs(texts, part=["x"] * len(texts))
    rows = packing.pack(docs, max_tokens=50, batch_tokens=200, buckets=4, shard_rows=5).collect()
    parts = sorted((r.doc_id, r.part, r.text) for r in rows)
    assert ["".join(t for d, _, t in parts if d == i) for i in range(len(texts))] == [t or "" for t in texts]
    batches: dict = {}
    for r in rows:
        assert r.n_tokens <= r.bucket
        batches.setdefault((r.bucket, r.batch), []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) * b <= 200 for (b, _), s in batches.items())
    for b in {b for b, _ in batches}:
        assert sum(len(s) < 200 // b for (x, _), s in batches.items() if x == b) <= 1


def _labelled(spark, make_docs, texts, target, values):
    labels = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"doc_id long, {target} int")
    return make_docs(texts), labels


def test_toxicity_finds_unseen_spellings(spark, make_docs):
    rng = random.Random(4)
    insults = ["grumbleface", "grumblefaces", "snotbucket", "snotbuckets"]  # made up for the test
    texts = [_text(rng, "en", 60) + (f" {rng.choice(insults)} {_text(rng, 'en', 60)}" if i % 2 else "")
             for i in range(200)]
    docs, labels = _labelled(spark, make_docs, texts, "toxic", [i % 2 for i in range(199)] + [None])
    model = toxicity.fit_toxicity(docs, labels)
    new = make_docs([_text(rng, "en", 400) + " grumblefacey snotbuckety", _text(rng, "en", 400), None, ""])
    score = [r.score for r in toxicity.score_toxicity(new, model).orderBy("doc_id").collect()]
    assert score[0] > 0.7 and max(score[1:]) < 0.3
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(new, none).agg(F.max("score")).first()[0] < 0.01


def test_toxicity_learns_from_the_end_of_long_texts(spark, make_docs):
    rng = random.Random(6)
    filler = _text(rng, "en", 5000)  # over 20,000 characters; the insult is made up for the test
    texts = [f"{filler} {_text(rng, 'en', 9)}" + " snotbucket" * (i % 2) for i in range(40)]
    texts[0] = "x" * 3000  # one run of letters, longer than a piece
    docs, labels = _labelled(spark, make_docs, texts, "toxic", [i % 2 for i in range(40)])
    new = make_docs([filler + " snotbuckets", filler])
    score = [r.score for r in toxicity.score_toxicity(new, toxicity.fit_toxicity(docs, labels)).orderBy("doc_id")
             .collect()]
    assert score[0] > 0.7 and score[1] < 0.3


def test_quality_and_rules_learn_from_labels(spark, make_docs):
    rng = random.Random(5)
    texts = [_text(rng, "en", 40) if i % 3 else " ".join(w + "###" for w in _text(rng, "en", 40).split())
             for i in range(300)]
    docs, labels = _labelled(spark, make_docs, texts, "quality", [int(i % 3 > 0) for i in range(300)])
    new = make_docs([_text(rng, "en", 50), "the### and### that### " * 9, None, "# one mark " + _text(rng, "en", 50)])
    scored = quality.score_quality(new, quality.fit_quality(docs, labels)).orderBy("doc_id").collect()
    assert scored[0].score > 0.7 and scored[1].score < 0.3 and 0 <= scored[2].score <= 1
    learned = rules.learn_rules(docs, labels)
    verdict = rules.with_statistics(new).withColumn("kept", rules.keep_expression(learned)).orderBy("doc_id").collect()
    assert learned and [r.kept for r in verdict] == [True, False, False, True]


def test_repeated_words_and_lines(spark, make_docs):
    texts = ["a b c d e f a b c d e", "x\nx\n\n\n y\n y\n", "a a a a a a a", None]
    got = rules.with_statistics(make_docs(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_repeat_words, r.n_dup_lines) for r in got] == [(11, 10, 0), (4, 0, 2), (7, 7, 0), (0, 0, 0)]
