"""Personal data against a plain-Python search.  All names, numbers and addresses are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from touchline.llm import personal, queries

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", EMAIL, lambda m: True), ("ip", IP, lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", CARD, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", PHONE, lambda m: 8 <= len(digits(m)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, ok in kinds
            for m in re.finditer(pattern, text or "") if ok(m.group())]


def test_base_findings_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    pieces = ["a.b@mail.example.com", "x@y", "@", "+d@e.f", "1.2.3.4", "256.1.1.1", "001.02.0003.4.5", "4111111111111111",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+12", "+", " ", " ", "é", "😀", ".", "-",
              "12", "a", "\n", "(", "7536784127813050 4845168114407329"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(400)]
    texts += [None, "", "a@b.c " * 2000, "9" * 50_000, "a" * 50_000, "1 " * 20_000, " ".join(["4111111111111111"] * 3)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = queries.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(w.startswith(k) for w in want) for k in ("email", "ip", "card", "phone")]
        assert set(want) <= set(r.spans.split(","))


def test_checksums_and_context_add_findings(spark, make_docs):
    docs = make_docs(["iban DE89 3704 0044 0532 0130 00 ok", "DE88370400440532013000", "social security 078-05-1120",
                      "part 078-05-1120", "7536784127813050 4845168114407329", "call 020 7946 0958", "take 020 7946 0958",
                      "call +1 017 555 7713"], findings=["x"] * 8)
    got = {r.doc_id: [f.kind for f in r.findings] for r in personal.find_personal_data(docs).collect()}
    assert got == {0: ["iban"], 1: [], 2: ["national_id"], 3: [], 4: ["card", "card"], 5: ["phone"], 6: [], 7: ["phone"]}
    assert personal.find_personal_data(docs.where("doc_id < 0")).count() == 0

