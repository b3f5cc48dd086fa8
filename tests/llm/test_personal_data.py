"""Spans equal those of Python's regular expressions; checksums and context words decide about the rest.

All personal data here is made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from screenwise.llm import personal_data, spans
from screenwise.llm.jobs import scan_personal_data as personal_data_report

PICK = random.Random(8)
PARTS = ["a@b.c", "@", ".", "-", " ", "  ", "+", "4111 1111 1111 1111", "4111111111111111", "1", "23", "0", "x", "é😀", "%x@y-z.org", "10.0.0.1",
         "256.1.1.1", "+1 (555) 010-9999", "(", ")", "\n", "5500-0000-0000-0004", "1.2.3.4.5.6.7.8", "_"]
TEXTS = [None, "", "plain words"] + ["".join(PICK.choices(PARTS, k=PICK.randint(1, 25))) for _ in range(400)]


def luhn(number: str) -> bool:
    values = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(re.sub("[^0-9]", "", number)))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def base(text: str) -> list[tuple[int, int, int]]:
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= size(m) <= 19 and luhn(m[0])),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= size(m) <= 15)]
    return [(k, m.start(), m.end()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m)]


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return [r["spans"] for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]


def test_base_spans(spark):
    total = 0
    for text, row in zip(TEXTS, found(spark, TEXTS)):
        mine = [(s["kind"], s["start"], s["end"]) for s in row if s["kind"] < 4]
        assert mine == base(text or ""), text
        total += len(mine)
    assert total > 800


@pytest.mark.parametrize("text, names", [
    ("pay to DE89 3704 0044 0532 0130 00 THE end", ["iban"]), ("pay to GB29NWBK60161331926819.", ["iban"]),
    ("pay to DE88 3704 0044 0532 0130 00", []), ("her SSN is 219-09-9999", ["ssn"]), ("part 219-09-9999 is sold out", []),
    ("social security: 000-12-3456", []), ("born on 1984-03-12 in Kisumu", ["birth"]), ("released on 1984-03-12", [])])
def test_checksums_and_context(spark, text, names):
    assert [personal_data.KINDS[s["kind"]].name for s in found(spark, [text])[0]] == names


def test_context_raises_the_score(spark):
    near, alone = found(spark, ["my card 4111111111111111", "see 4111111111111111"])
    assert near[0]["score"] > alone[0]["score"] >= personal_data.ENOUGH


def test_report(spark, small_dir):
    """Counts and digest per document, on all documents of a folder."""
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = personal_data_report(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = base(texts[r["doc_id"]] or "")
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(k == kind for k, _, _ in known) for kind in range(4)]
        listed = ",".join(f"{('email', 'ip', 'card', 'phone')[k]}:{start}:{end}" for k, start, end in known)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and r["spans"].startswith(listed)


def test_long_texts(spark):
    """Endless strings and many spans take about linear time."""
    texts = ["a" * 2_000_000, "1 " * 500_000, "1." * 500_000, "a@" + "b." * 500_000 + "c", "+1" * 500_000, "x@y.z " * 20_000]
    begin = time.time()
    rows = found(spark, texts)
    assert [len(r) for r in rows[:1] + rows[3:4] + rows[5:]] == [0, 1, 20_000] and time.time() - begin < 60


def test_running_totals(spark):
    row = spark.range(1).select(*[spans.running_totals(F.array(*[F.lit(x) for x in range(n)]).cast("array<int>")).alias(str(n)) for n in (0, 1, 2, 7, 50)]).first()
    assert all(row[str(n)] == [sum(range(k)) for k in range(n)] for n in (0, 1, 2, 7, 50))


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
