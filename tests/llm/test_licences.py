import random
import re
import textwrap
from itertools import combinations
from pathlib import Path

import pytest

from tastemill.llm import licences
from tastemill.llm.licence_texts import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXTS,
    MIT,
    TEXTS,
    built_in_texts,
)
from tests.llm.texts import make_edge_case_rows, make_prose
from tests.support import collect_sorted

KNOWN_LICENCE_SCHEMA = "licence string, category string, text string"
# Debian-based systems install the published texts of the long licences here.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")

# The copyright holders below are fictional.
REWRAPPED_MIT = (
    textwrap.fill(MIT.upper(), 50)
    .replace("SUBLICENSE", "SUB-LICENCE")
    .replace('"', "“")
)
BULLETED_BSD = (
    TEXTS["BSD-3-Clause"].replace("1.", " *").replace("2.", "(b)").replace("3.", "iii)")
)
COMMENTED_GPL = textwrap.indent(
    f"Copyright (C) 2020 A. Nobody\n\n{TEXTS['GPL-3.0']}\n\nmain()",
    "# ",
    lambda _: True,
)
BSD_WITH_RIGHTS_RESERVED = f"(c) 2001 Example\nAll rights reserved.\n\n{BULLETED_BSD}"
TWO_NOTICES = f"Released under the MIT License.\n{make_prose(1, 9)}\r\nlicenced under CC BY-NC 4.0"
SOURCE_FILE = (
    textwrap.indent(f"Widgets\n(c) 2020 Example\n\n{MIT}\n", " * ", lambda _: True)
    + " */\nint main() {}"
)
BUNDLE = "\n\n".join(
    [
        make_prose(4, 30),
        TEXTS["Zlib"],
        make_prose(5, 30),
        TEXTS["BSD-2-Clause"],
        TEXTS["BSL-1.0"],
    ]
)
BSD_WITH_NAMED_HOLDER = (
    TEXTS["BSD-3-Clause"]
    .replace("the copyright holder", "Example, Inc.")
    .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "A. NOBODY")
    .replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS", "EXAMPLE, INC.")
)
CASES = [
    (SOURCE_FILE, None, ["MIT"], "permissive"),
    (BUNDLE, None, ["BSD-2-Clause", "BSL-1.0", "Zlib"], "permissive"),
    (
        f"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{make_prose(7, 900)}",
        None,
        ["GPL-2.0"],
        "copyleft",
    ),
    (BSD_WITH_NAMED_HOLDER, "BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        f"{make_prose(6, 30)}\n\n{BSD_WITH_NAMED_HOLDER}",
        None,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        MIT.replace(
            "\n\nTHE SOFTWARE", "\n\nIt may only be used for good.\n\nTHE SOFTWARE"
        ),
        None,
        [],
        None,
    ),
    (
        f"MIT Licence\n\nCopyright © 2019 Example Ltd\n\n{REWRAPPED_MIT}\n",
        "MIT",
        ["MIT"],
        "permissive",
    ),
    (
        BSD_WITH_RIGHTS_RESERVED,
        "BSD-3-Clause",
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    (COMMENTED_GPL, None, ["GPL-3.0"], "copyleft"),
    (TWO_NOTICES, None, ["CC-BY-NC-4.0", "MIT"], "non-commercial"),
    (
        f"{make_prose(2, 20_000)}\n© Example. All Rights Reserved",
        None,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (MIT.replace("free of charge", "for a fee"), None, [], None),
    (f"{MIT}\nIt may only be used for good.", None, [], None),
    ("Not released under the MIT License.", None, [], None),
    (
        "© 2021 Foo. Licensed under CC BY-NC 4.0",
        "CC-BY-NC-4.0",
        ["CC-BY-NC-4.0"],
        "non-commercial",
    ),
    ("(c) 2021 Foo Inc. - released under GPLv3", "GPL-3.0", ["GPL-3.0"], "copyleft"),
    (
        " ".join(f"Copyright (c) 2020 A. Nobody <no@example.org> {MIT}".split()),
        "MIT",
        ["MIT"],
        "permissive",
    ),
    (
        f"Copyright 2020 Foo. Commercial use is forbidden.\n\n{MIT}",
        None,
        ["MIT"],
        "permissive",
    ),
    (f"Copyright 2020 Foo Ltd., for personal study\n{MIT}", None, [], None),
    (
        f"Copyright 2020 Foo. All rights reserved. Ask us first.\n{MIT}",
        None,
        [ALL_RIGHTS_RESERVED],
        "reserved",
    ),
    (
        MIT.replace('PROVIDED "AS', 'PROVIDED FOR NON-COMMERCIAL USE ONLY AND "AS'),
        None,
        [],
        None,
    ),
    (
        MIT.replace('PROVIDED "AS', 'PROVIDED BY FOO FOR ACADEMIC USE "AS'),
        None,
        [],
        None,
    ),
    (MIT.replace("THE AUTHORS", "THIS BE SOLD OR THE AUTHORS"), None, [], None),
    (
        "// SPDX-License-Identifier: GPL-3.0-only",
        "GPL-3.0-only",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;",
        None,
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "# SPDX-License-Identifier: MIT OR Apache-2.0",
        None,
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: (GPL-2.0+ WITH Some-exception) AND (ISC)",
        None,
        ["GPL-2.0", "ISC"],
        "copyleft",
    ),
]


@pytest.mark.parametrize("most_broadcast", [licences.MOST_BROADCAST_DIGESTS, 0])
def test_matches_reformatted_licences_but_not_modified_terms(
    documents, monkeypatch, most_broadcast
):
    monkeypatch.setattr(licences, "MOST_BROADCAST_DIGESTS", most_broadcast)
    result_df = licences.scan_licences(
        documents([(i, case[0]) for i, case in enumerate(CASES)])
    )
    assert collect_sorted(result_df.drop("canonical_digest")) == [
        (i, *case[1:]) for i, case in enumerate(CASES)
    ]


def read_system_licences():
    for licence in dict.fromkeys(entry[0] for entry in LONG_TEXTS):
        file_name = licence.removesuffix(".0") if "GPL" in licence else licence
        terms, end_marker, appendix = (
            (SYSTEM_LICENCE_DIR / file_name)
            .read_text()
            .partition("END OF TERMS AND CONDITIONS")
        )
        for text in dict.fromkeys(
            [terms + end_marker + appendix, terms + end_marker, terms]
        ):
            yield licence, text


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.is_dir(),
    reason="this system does not carry the published texts",
)
def test_long_licences_match_built_in_digests(documents):
    published = list(read_system_licences())
    assert [
        (licence, *licences.text_signature(text)) for licence, text in published
    ] == list(LONG_TEXTS)

    def scan_transformed(transform):
        return licences.scan_licences(
            documents([(i, transform(text)) for i, (_, text) in enumerate(published)])
        )

    reformatted_df = scan_transformed(
        lambda text: textwrap.indent(
            text.upper().replace("LICENSE ", "LICENCE ", 3), "# "
        )
    )
    assert collect_sorted(reformatted_df, "doc_id", "licence") == [
        (i, licence) for i, (licence, _) in enumerate(published)
    ]
    assert (
        scan_transformed(lambda text: text.replace(" not ", " ", 1))
        .filter("licence IS NOT NULL")
        .count()
        == 0
    )
    embedded_rows = collect_sorted(
        scan_transformed(
            lambda text: f"{make_prose(8, 30)}\n\n{text}\n\n{make_prose(9, 30)}"
        ),
        "doc_id",
        "licences",
    )
    assert all(published[i][0] in detected for i, detected in embedded_rows)


def test_loads_additional_licences_from_folder(spark, documents, tmp_path):
    (tmp_path / "Example-1.0.txt").write_text(
        "Copyright <year> <holder>\n\nDo as you like,\nbut share & enjoy."
    )
    (tmp_path / "GPL-2.0.txt").write_text(make_prose(3, 500))
    docs_df = documents(
        [(1, "Do as you like but share and enjoy!"), (2, make_prose(3, 500))]
    )
    result_df = licences.scan_licences(
        docs_df, licences.known_licences(spark, str(tmp_path))
    )
    actual = collect_sorted(result_df, "doc_id", "licence", "category")
    assert actual == [(1, "Example-1.0", "unclassified"), (2, "GPL-2.0", "copyleft")]


def test_finds_known_texts_in_any_contiguous_paragraph_range(frame, documents):
    rng = random.Random(0)

    def make_paragraphs(n):
        return [
            " ".join(rng.choices(["do", "go", "stay"], k=rng.randint(1, 2)))
            for _ in range(n)
        ]

    known_texts = {" ".join(make_paragraphs(rng.randint(1, 5))) for _ in range(25)}
    docs = [make_paragraphs(n) for n in range(40)]
    expected = [
        (
            i,
            sorted(
                known_texts
                & {
                    " ".join(doc[start:stop])
                    for start, stop in combinations(range(len(doc) + 1), 2)
                }
            ),
        )
        for i, doc in enumerate(docs)
    ]
    known_df = frame(
        [(text, "permissive", text) for text in [*known_texts, "", None]],
        KNOWN_LICENCE_SCHEMA,
    )
    result_df = licences.scan_licences(
        documents([(i, "\n\n".join(doc)) for i, doc in enumerate(docs)]), known_df
    )
    assert collect_sorted(result_df, "doc_id", "licences") == expected


def test_scan_matches_brute_force(documents):
    rng = random.Random(1)
    licence_by_signature = {
        licences.text_signature(text): licence for licence, _, text in built_in_texts()
    }
    notices = [
        "Text is available under CC0",
        "© Foo. Released under GPLv2",
        "Not under MIT",
        "Copyright 2020 Foo",
    ]
    fragments = [
        BSD_WITH_NAMED_HOLDER,
        REWRAPPED_MIT,
        TEXTS["Zlib"],
        *MIT.split("\n\n"),
        *notices,
        make_prose(1, 20),
    ]
    texts = [
        "".join(
            s + rng.choice(["\n", "\n\n", "\n\n"])
            for s in rng.choices(fragments, k=i % 5)
        )
        for i in range(80)
    ]

    def brute_force_scan(text):
        parts = re.split("\n\n|\n(?=©|Copyright 2)|(?<=2020 Foo)\n", text)
        passages = [
            "\n".join(parts[start:stop])
            for start, stop in combinations(range(len(parts) + 1), 2)
        ]
        detected = {
            licence_by_signature.get(licences.text_signature(passage))
            for passage in [*passages, *text.splitlines()]
        }
        return licence_by_signature.get(licences.text_signature(text)), sorted(
            detected - {None}
        )

    actual = collect_sorted(
        licences.scan_licences(documents(enumerate(texts))),
        "doc_id",
        "licence",
        "licences",
    )
    assert actual == [(i, *brute_force_scan(text)) for i, text in enumerate(texts)]


def test_empty_licence_table_matches_nothing(frame, documents):
    assert collect_sorted(
        licences.scan_licences(documents([(1, MIT)]), frame([], KNOWN_LICENCE_SCHEMA)),
        "licences",
    ) == [([],)]


def test_edge_case_rows_match_nothing_and_are_deduplicated(documents):
    result_df = licences.scan_licences(documents(make_edge_case_rows()))
    assert collect_sorted(result_df, "licence", "licences", "category") == [
        (None, [], None)
    ] * len(set(make_edge_case_rows()))
    assert licences.scan_licences(documents([])).count() == 0
