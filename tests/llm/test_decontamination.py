from __future__ import annotations

import re

from pyspark.sql import functions as F

from touchline.llm.decontamination import find_matches, hit_words, remove_contaminated


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _brute(text, items, window):
    words, hit, ids = _words(text), set(), set()
    for key, item in items:
        iw = _words(item)
        n = min(window, len(iw))
        for j in range(len(iw) - n + 1 if n else 0):
            for p in range(len(words) - n + 1):
                if words[p:p + n] == iw[j:j + n]:
                    hit |= set(range(p, p + n))
                    ids.add(str(key))
    return len(words), len(hit), sorted(ids)


def test_matches_equal_brute_force(spark, make_docs, babble):
    items = [(1, babble(30)), (2, babble(12, 3)), (3, "w1, W2"), (4, None), (5, " .. "), (6, babble(10)), (7, "ünï w5 w6")]
    long_item = items[0][1].split()
    texts = [None, "", "  ", babble(200, 3), babble(50) + " " + items[0][1].upper() + " " + babble(9),
             " ".join(long_item[3:13]), " ".join(long_item[3:12]), " ".join(long_item[:9]), "w1--w2 x w1 w2",
             babble(3000, 3), "Ünï ünï w5 w6", items[5][1] + "!" + items[5][1]]
    docs = make_docs(texts, matches=["x"] * len(texts))
    table = spark.createDataFrame(items, "item_id long, text string")
    for window, block in ((10, 16 << 20), (5, 60), (1, 16 << 20)):
        got = find_matches(docs, table, window, block_bytes=block).withColumn("hit", hit_words(F.col("matches")))
        for row in got.collect():
            n, hit, ids = _brute(texts[row.doc_id], items, window)
            assert (row.n_words, row.hit, sorted({m.item_id for m in row.matches})) == (n, hit, ids), (window, row)


def test_longest_match_and_place(spark, make_docs, babble):
    item = babble(25, 1000)
    docs = make_docs(["a b c " + item + " d", babble(40, 1000)])
    table = spark.createDataFrame([(9, item)], "item_id long, text string")
    row = find_matches(docs, table).orderBy("doc_id").first()
    assert [tuple(m) for m in row.matches] == [("9", 0, 3, 25)]
    kept = remove_contaminated(docs, table)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = make_docs(["a b"])
    assert find_matches(docs, none).first().matches == []
    assert find_matches(docs.where("doc_id < 0"), none).count() == 0
