"""Personal data spans against a plain search with the patterns as stated."""

import hashlib
import random
import re

from millrace.llm import pii

STATED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in text.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(STATED.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


# made-up addresses and numbers, some broken on purpose
TEXTS = [None, "", "nothing", "é🙂 a.b@c.example.org, x@y.com_z@w.org a@b@c.d @x.y", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.255",
         "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999 +49 30 1234567890123456",
         "call +44 20 7946 0000. 4111111111111111@mail.example.com", "a" * 30000, "1" * 30000, "a.b." * 5000 + "@",
         "mail x@example.com " * 400, "+1+1+1 (((1", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0 1 2"]


def test_base_spans_match_a_plain_search(spark):
    letters = random.Random(5)
    mixed = ["".join(letters.choice("ab@..0159 -+()é") for _ in range(60)) for _ in range(600)]
    texts = TEXTS + mixed
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    base = [d for d in pii.DETECTORS if d.base]
    for row in pii.find_personal_data(docs, base).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.spans] == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_checks_and_context_decide_on_further_kinds(spark):
    # made-up account numbers, the first with a right check sum
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789",
             "part 123-45-6789", "phone 030 1234 5678", "order 030 1234 5678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: {s.kind for s in r.spans} for r in pii.find_personal_data(docs).collect()}
    assert [sorted(kinds[i]) for i in range(6)] == [["iban"], [], ["national_id"], [], ["local_phone"], []]


def test_one_context_word_serves_a_list(spark):
    # made-up numbers; the last one stands too far from the word
    texts = ["SSN: 123-45-6789, 234-56-7890", "phone 030 1234 5678, 030 1234 5679",
             f"ssn 123-45-6789 {'x' * 30} 234-56-7890"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert found == {0: [("national_id", 5), ("national_id", 18)], 1: [("local_phone", 6), ("local_phone", 21)],
                     2: [("national_id", 4)]}


def test_query_columns(spark, data_root):
    rows = pii.document_personal_data(spark, f"{data_root}/sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for row in rows.collect():
        expected = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row.n_email == sum(span.startswith("email") for span in expected)
    assert rows.count() == len(texts)
