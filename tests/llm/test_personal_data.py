"""Personal data against plain regular expressions; all of the data is made up."""

import random
import re

from subscope.llm.personal_data import personal_data, redact
from subscope.llm.scratch import Scratch
from tests.llm.helpers import docs

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd = sum(map(int, digits[::-1][::2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[::-1][1::2])) % 10 == 0


def counts(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in value.split(".")) if kind == "ip" else True,
        "card": 16 <= len(digits) <= 19 and luhn(digits or "0"),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def expected(text):
    return [
        [(m.start(), m.end()) for m in re.finditer(p, text or "") if counts(kind, m.group())]
        for kind, p in PATTERNS.items()
    ]


def rows():
    draw = random.Random(8)
    parts = ["a", "b.c", "@", "@x", ".", "-", " ", "+", "%", "1", "255", "256", "007", "10.1.2.3", "4111 1111-1111 1111",
             "5500000000000004", "+1 (555) 010-9999", "é", "😀", "\n", "(", "x@y.org", "_"]
    made = ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(1500)]
    long = ["1" * 20_000, "a" * 20_000, "a@b" + ".c" * 20_000, "1 " * 20_000, "1." * 20_000, "+1" + "(" * 9000]
    return [*enumerate([*made, *long, "", None], 100)]


def test_fixed_forms(spark):
    made = rows()
    found = personal_data(docs(spark, made), Scratch(spark, "test")).collect()
    texts = dict(made)
    assert len(found) == len(made)
    for row in found:
        got = [[(s.start, s.end) for s in row[kind]] for kind in PATTERNS]
        assert got == expected(texts[row.doc_id]), repr(texts[row.doc_id])[:300]


def test_context_finds_identifiers_and_redaction_removes_them(spark):
    draw = random.Random(9)
    key = lambda: "".join(draw.choices("0123456789abcdef", k=40))
    made = [(i, f'The words {i} differ. api token = "{key()}" and more') for i in range(12)]
    made += [(20, 'é 😀 api token = "tok-7731-xyz" mail a.b@c.org'), (21, "Model number AB-12345678 is no secret")]
    made += [(22, None), (23, ""), (20, 'é 😀 api token = "tok-7731-xyz" mail a.b@c.org'), (None, "call +1 555 010 9999 now")]
    frame = docs(spark, made)
    found = personal_data(frame, Scratch(spark, "test"))
    values = {(row.doc_id, s.value) for row in found.collect() for s in row.id}
    assert (20, "tok-7731-xyz") in values and not any(i in (21, 22, 23, None) for i, _ in values)
    clean = redact(frame, found)
    assert clean.columns == frame.columns
    texts = [(row.doc_id, row.text) for row in clean.collect()]
    assert len(texts) == len(made)
    assert texts.count((20, 'é 😀 api token = "[ID]" mail [EMAIL]')) == 2
    assert {(21, made[13][1]), (22, None), (23, ""), (None, "call [PHONE] now")} <= set(texts)
    assert personal_data(docs(spark, []), Scratch(spark, "test")).count() == 0


def test_lone_key_is_found_and_redacted(spark):
    """A made-up key at the start of a text and one in a context of its own."""
    key = "9f86d081884c7d659a2feaa0c55ad015"
    table = docs(spark, [(1, f"{key} opens this text"), (2, f"an odd place {key}"), (3, "no key here")])
    found = personal_data(table, Scratch(spark, "test"))
    assert {r.doc_id: [s.value for s in r.id] for r in found.collect()} == {1: [key], 2: [key], 3: []}
    assert all(key not in r.text for r in redact(table, found).collect())
