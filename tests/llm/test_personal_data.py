"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from userprism.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_digit(number: str) -> str:
    return next(d for d in "0123456789" if passes(number + d))


def passes(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS.values()):
        for m in re.finditer(pattern, text or ""):
            count = re.sub("[^0-9]", "", m[0])
            right = [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 13 <= len(count) <= 19 and passes(count), 9 <= len(count) <= 15]
            if right[kind]:
                found.append((kind, m.start(), m.end()))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = lambda: (lambda x: x + check_digit(x))(number(15))
    phone = lambda: f"+1 ({number(3)}) 555-{number(4)}"
    sample = [f"é word {card()} and {number(16)}, call {phone()} or a.b{i}@mail.example.com, {number(7)}" for i in range(300)]
    parts = ["a", "1", "22", "255", "256", ".", ".", "@", "@", "-", " ", "+", "+1", "(", ")", "_", "%", "é", "😀", "4111111111111111", "000", "x.y"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    joined = [f"see {phone()} {card()}" for _ in range(3)]
    return [*joined, None, "", "a@b", "1.2.3.4 " * 3000, "a" * 30_000, "9" * 30_000, "a@b" + ".c" * 9000, *sample, *odd]


def test_spans_equal_plain_patterns(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, added string").repartition(4)
    judge = personal_data.learn_spans(docs.where("doc_id < 310"))
    found = personal_data.find_personal_data(docs, judge).withColumn("clean", personal_data.redact(F.col("text"), F.concat("sure", "added")))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].sure] == plain_spans(text), text
        assert all(a.end <= s.start or s.end <= a.start for a in rows[i].added for s in rows[i].sure)
    # A phone number right before a card number fits no rule; the trees find both.
    assert all(rows[i].clean == "see [phone] [card]" for i in range(3))
    assert rows[3].clean is None
    assert re.fullmatch(r"é word \[card\] and [0-9]{16}, call \[phone\] or \[email\], [0-9]{7}", rows[11].clean)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("no data",), (None,), ("a@b.example",)], "text string")
    for some in (docs, docs.limit(0)):
        rows = personal_data.find_personal_data(some, personal_data.learn_spans(some)).collect()
        assert sum(len(r.sure) for r in rows) == some.where("text like '%@%'").count() and not any(r.added for r in rows)


def test_every_proposal_counts(spark):
    # Two made-up card numbers, one with a wrong check digit, are enough to tell them apart.
    docs = spark.createDataFrame([("pay 4111111111111111",), ("pay 4111111111111112",)], "text string")
    assert list(personal_data.learn_spans(docs).thresholds) == [personal_data.KINDS.index("card")]
