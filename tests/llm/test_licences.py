import textwrap

from triset.llm.licences import KNOWN_LICENCES, LONG_LICENCES, canonical, scan_licences


def test_canonical_form():
    assert canonical("Copyright (c) 2020 Someone\nThe  Licence, sublicensed:\n© me\nAll rights reserved.\nWHILST") == "the license sublicensed while"
    assert canonical("we hold no copyright here") == "we hold no copyright here"


def test_whole_texts_and_lines(spark):
    mit = next(text for name, text in KNOWN_LICENCES if name == "MIT")
    rows = [(1, "Copyright 1999 A. Person\n\n" + mit.upper().replace(" ", "\n")), (2, mit + " and more"), (3, "Prose.\nreleased under the MIT licence\nMore."), (3, None), (None, ""), (5, "..."),
            (6, "Licensed under CC BY-NC 4.0.\nReleased under the MIT License!\nReleased under the MIT License!"), (7, " " * 50_000 + "\n" * 50_000), (8, "under " * 20_000)]
    got = {r.doc_id if r.doc_id != 3 or r.line_licences else "empty": r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].licence == "MIT" and got[2].licence is None
    assert got[3].line_licences == ["MIT"] and got[3].licence is None
    assert got[6].line_licences == ["CC-BY-NC-4.0", "MIT"]
    assert len(got) == len(rows) and all(got[k].licence is None and got[k].line_licences == [] for k in ("empty", None, 5, 7, 8))


def test_long_licences_and_wrapped_headers(spark):
    known = dict(reversed(KNOWN_LICENCES[:20]))
    header = "/*\n * Copyright 2001 A. Person\n *\n" + "".join(f" * {line}\n" for line in textwrap.wrap(known["MIT"], 70)) + " */\nint main() {}\n"
    bsd = next(text for name, text in KNOWN_LICENCES if name == "BSD-3-Clause")
    rows = [(1, header), (2, bsd), (3, "Read this.\n\n" + textwrap.fill(bsd, 60) + "\n\nThanks."), (4, header.replace("free of charge", "at a charge"))]
    got = {r.doc_id: (r.licence, r.line_licences) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (None, ["MIT"]), 2: ("BSD-3-Clause", ["BSD-3-Clause"]), 3: (None, ["BSD-3-Clause"]), 4: (None, [])}
    assert {name for name, *_ in LONG_LICENCES} == {"Apache-2.0", "MPL-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "CC0-1.0"}


def test_no_documents_and_no_licences(spark, documents, no_documents, odd_texts):
    assert scan_licences(no_documents).count() == 0
    assert scan_licences(documents).count() == len(odd_texts)
