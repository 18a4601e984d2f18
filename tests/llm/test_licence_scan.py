"""Licence texts in other spellings and wrappings."""

import textwrap

from subscope.llm.licence_scan import known_licences, scan_licences
from tests.llm.helpers import docs


def test_whole_texts_and_notices(spark):
    known = known_licences(spark)
    texts = {row.licence: row.text for row in known.collect()}
    mit = texts["MIT"] if "\n" in texts["MIT"] else next(r.text for r in known.collect() if r.licence == "MIT" and "\n" in r.text)
    wrapped = "\n".join(textwrap.fill(p, 60) for p in mit.upper().replace("LICENSE", "LICENCE").split("\n\n"))
    rows = [
        (1, wrapped.replace("<YEAR> <COPYRIGHT HOLDERS>", "2019 Made-up Owner")),
        (2, texts["ISC"] + "\nand more"),
        (3, "Some prose.\nreleased under the MIT licence\n"),
        (4, "Licensed under CC BY-NC 4.0."),
        (5, None), (6, ""), (7, "\n\n"), (8, "No licence at all."), (4, "Licensed under CC BY-NC 4.0."),
        (None, "Released under the MIT License."),
    ]
    found = sorted(map(tuple, scan_licences(docs(spark, rows), known).collect()), key=str)
    assert found == sorted(
        [(1, None, "MIT"), (3, 1, "MIT"), (4, None, "CC-BY-NC-4.0"), (4, None, "CC-BY-NC-4.0"), (None, None, "MIT")], key=str
    )
    assert scan_licences(docs(spark, []), known).count() == 0
    assert scan_licences(docs(spark, rows), known.limit(0)).count() == 0


def test_every_full_licence_is_found_inside_a_comment(spark):
    known = known_licences(spark)
    full = [row for row in known.collect() if "\n" in row.text]

    def rewrapped(text):
        for paragraph in text.split("\n\n"):
            owned = any(sign in paragraph.lower() for sign in ("copyright", "(c)", "reserved"))
            yield paragraph if owned else textwrap.fill(paragraph, 50)

    comments = ["\r\n".join(f" * {line.upper()}" for line in "\n\n".join(rewrapped(r.text)).split("\n")) for r in full]
    found = scan_licences(docs(spark, list(enumerate(comments))), known).where("line is null").collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, r.licence) for i, r in enumerate(full)}
    assert {"Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause"} <= {r.licence for r in full}
