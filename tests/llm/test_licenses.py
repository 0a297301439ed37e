"""Tests for license detection. The files and copyright holders are fictional."""

import math
import re
from collections import Counter

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal
from tierforge.llm.license_templates import (
    APACHE,
    MIT,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    TEXTS,
    TITLES,
)
from tierforge.llm.licenses import find_nearest_templates, scan_licenses

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"


def comment_out(text: str, prefix: str) -> str:
    return "".join(f"{prefix} {line}\n" for line in text.splitlines())


def test_similarities_match_reference_tfidf_cosine(frame):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def vectorize(text: str) -> dict[str, float]:
        idf = {
            term: 1 + math.log(len(TEMPLATES) / doc_freq.get(term, len(TEMPLATES)))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left: dict, right: dict) -> float:
        return sum(weight * right.get(term, 0) for term, weight in left.items())

    passages = [
        MIT[:400],
        f"Copyright Zed Quux {APACHE}",
        "Licensed under CC BY 4.0 by Ann",
        "a fishing license",
    ]
    matches = find_nearest_templates(
        frame("key int, passage string", enumerate([*passages, "zzz"]))
    ).collect()
    expected = [
        max(
            cosine_similarity(vectorize(passage), vectorize(text))
            for _, text in TEMPLATES
        )
        for passage in passages
    ]
    assert [row.similarity for row in sorted(matches)] == pytest.approx(expected)


def test_classifies_license_headers_and_notices_anywhere_in_file(frame):
    copyright_notice = "Copyright (c) 2021 Quux Ltd. All rights reserved.\n\n"
    cases = [
        (comment_out(copyright_notice + text, "#") + "\nimport os\n", name)
        for name, text in TEXTS.items()
    ]
    cases += [
        (
            f"/*\n{comment_out(copyright_notice + APACHE, ' *')} */\nclass A {{}}",
            "Apache-2.0",
        ),
        ("// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0"),
        (
            "words and words\n" * 100_000 + "Licensed under CC BY-NC 4.0.\nmore",
            "CC-BY-NC-4.0",
        ),
        ("Some prose. Licensed under CC BY 4.0. More prose follows here.", "CC-BY-4.0"),
        (
            "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3",
            "GPL-3.0",
        ),
        ("© 2020 Ann Example, all rights reserved", ALL_RIGHTS_RESERVED),
        ("He lost his driving license under the bridge.", None),
        ("Released under the Frobnicate Software License.", None),
    ]
    files_df = frame(
        FILES_SCHEMA,
        [
            (doc_id, "r", f"{doc_id}.txt", text)
            for doc_id, (text, _) in enumerate(cases)
        ],
    )
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == [
        name for _, name in cases
    ]


def test_leading_license_takes_precedence_over_quoted_or_bundled_licenses(frame):
    terms = "".join(f"{i}. This License says so.\n\n" for i in range(40))
    bundled_text = f"{terms}These works are bundled:\n\n{MIT}\n\n{TEXTS['BSD-2-Clause']}\n\n{TEXTS['GPL-3.0']}"
    copyright_notice = "Copyright 2020 Ann\nAll rights reserved.\n\n"
    cases = [
        (f"\n   {title.upper()}\n\n{bundled_text}", name)
        for name, title in TITLES.items()
    ]
    cases += [
        (f"{copyright_notice}{TEXTS[name]}\n\n{bundled_text}", name)
        for name in ("BSD-3-Clause", "ISC")
    ]
    cases += [(f"{copyright_notice}{terms}{APACHE}", "Apache-2.0")]
    files_df = frame(
        FILES_SCHEMA,
        [
            (doc_id, str(doc_id), "LICENSE", text)
            for doc_id, (text, _) in enumerate(cases)
        ],
    )
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == [
        name for _, name in cases
    ]


def test_files_inherit_license_from_nearest_ancestor_in_same_repository(frame):
    cases = [
        (
            "a",
            "LICENSE",
            f"MIT License\n\nCopyright 2020 Ann\n\n{MIT}",
            "MIT",
            False,
            "LICENSE",
        ),
        ("a", "src/deep/x.py", "x = 1", "MIT", True, "LICENSE"),
        ("a", "src/license.py", None, "MIT", True, "LICENSE"),
        (
            "a",
            "src/own.py",
            comment_out(APACHE, "#"),
            "Apache-2.0",
            False,
            "src/own.py",
        ),
        ("a", "vendor/COPYING", TEXTS["GPL-3.0"], "GPL-3.0", False, "vendor/COPYING"),
        ("a", "./vendor//lib/y.c", "", "GPL-3.0", True, "vendor/COPYING"),
        ("a", "vendored/z.c", "", "MIT", True, "LICENSE"),
        ("a", "closed/LICENSE.txt", None, "NOASSERTION", False, "closed/LICENSE.txt"),
        ("a", "closed/w.c", "w", "NOASSERTION", True, "closed/LICENSE.txt"),
        ("a", None, "no path", None, False, None),
        ("b", "src/deep/x.py", "x = 1", None, False, None),
        (None, "LICENSE-MIT", MIT, "MIT", False, "LICENSE-MIT"),
        (None, "LICENSE-APACHE-2.0", APACHE, "Apache-2.0", False, "LICENSE-APACHE-2.0"),
        *[(None, "lib.rs", "", "Apache-2.0 AND MIT", True, "LICENSE-APACHE-2.0")] * 2,
    ]
    files_df = with_conflicting_columns(
        frame(FILES_SCHEMA, [(None, *row[:3]) for row in cases]),
        "license directory grant similarity",
    )
    actual_df = scan_licenses(files_df).select(
        "repo", "path", "license", "inherited", "declared_in"
    )
    assert_rows_equal(actual_df, [(*row[:2], *row[3:]) for row in cases])
    assert scan_licenses(frame(FILES_SCHEMA, [])).isEmpty()
