import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from keyfold.llm import queries
from keyfold.llm.licenses.catalog import (
    LONG_TEXT_DIGESTS,
    ALL_RIGHTS_RESERVED,
    builtin_licenses,
    read_licenses,
)
from keyfold.llm.licenses.scan import scan_licenses
from tests.helpers import sort_rows, get_executed_plan, collect_rows, write_text
from tests.llm.corpus import make_documents_df, random_text, read_table_rows

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED “AS IS” AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY & FITNESS. IN NO EVENT SHALL THE AUTHOR
BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

NO_LICENSE = ([], False, "none")

# Location of the standard license texts on Debian and its derivatives.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")

# The copyright holders and surrounding texts are fictional.
CASES = [
    (ISC, (["ISC"], True, "permissive")),
    (
        "ISC Licence\r\n\r\nCopyright (c) 2001 A. Person\r\n© 2002 Another\r\n"
        + ISC.upper(),
        (["ISC"], True, "permissive"),
    ),
    (textwrap.indent(textwrap.fill(ISC, 20), " * "), (["ISC"], True, "permissive")),
    (ISC.replace("any purpose", "any peaceful purpose"), NO_LICENSE),
    (
        f"{random_text(1, 200_000)}\nLICENCED UNDER CC BY-NC 4.0",
        (["CC-BY-NC-4.0"], False, "non_commercial"),
    ),
    (
        "Hello. Released under the\nMIT License. Bye.\n// SPDX-License-Identifier: GPL-2.0-only",
        (["GPL-2.0-only", "MIT"], False, "copyleft"),
    ),
    (
        "Text.\nCopyright 2020 Some Inc. All rights reserved.",
        ([ALL_RIGHTS_RESERVED], False, "reserved"),
    ),
    (
        "All rights reserved.\n(c) 2020 Some Inc. Licensed under the Apache License, Version 2.0.",
        (["Apache-2.0", ALL_RIGHTS_RESERVED], False, "permissive"),
    ),
    ("This is not released under the MIT License.", NO_LICENSE),
    ("... \n\n", NO_LICENSE),
    ("\r" * 500_000, NO_LICENSE),
    ("", NO_LICENSE),
    (None, NO_LICENSE),
]


def test_detects_reformatted_licenses_but_not_modified_terms(spark):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (0, CASES[3]), (None, CASES[5])]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in cases_with_ids]
    )
    result_df = scan_licenses(
        docs_df.withColumns(dict.fromkeys(["key", "canonical"], lit(0)))
    )
    assert collect_rows(result_df) == sort_rows(
        (doc_id, *expected) for doc_id, (_, expected) in cases_with_ids
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="needs the system's licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    cases = []
    for license_id in LONG_TEXT_DIGESTS:
        text = (
            SYSTEM_LICENSES_DIR
            / license_id.replace(".0-only", "").removesuffix("-only")
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        # The copyright holder is fictional.
        text_with_holder = text.replace(
            "[yyyy] [name of copyright owner]", "2020 Some Inc."
        )
        reformatted = textwrap.indent(text_with_holder.upper(), "# ").replace(
            "\n", "\r\n"
        )
        cases += [(license_id, variant, True) for variant in (text, terms, reformatted)]
        cases.append((license_id, text.replace(" not ", " "), False))

    result_df = scan_licenses(
        make_documents_df(spark, [(n, case[1]) for n, case in enumerate(cases)])
    )

    actual = collect_rows(result_df, "doc_id", "licenses", "is_license_text")
    assert [is_license_text for _, _, is_license_text in actual] == [
        is_license_text for _, _, is_license_text in cases
    ]
    assert all(
        cases[n][0] in license_ids
        for n, license_ids, is_license_text in actual
        if is_license_text
    )


def test_disclaimer_matching_ignores_holder_name_and_line_wrapping(spark):
    (text,) = (
        builtin_licenses(spark)
        .filter("license_id = 'BSD-3-Clause'")
        .select("text")
        .first()
    )
    # The copyright holders are fictional.
    variants = [
        text.replace("the copyright holder nor", "Some Inc. nor"),
        text.replace("SHALL THE COPYRIGHT HOLDER", "SHALL THE COPYRIGHT\nOWNER"),
        text.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "A. PERSON"),
        ISC.replace("THE AUTHOR", "SOME INC."),
        text.replace("BE LIABLE", "BE THANKED"),
    ]
    actual = collect_rows(
        scan_licenses(make_documents_df(spark, [*enumerate(variants)])),
        "doc_id",
        "licenses",
    )
    assert [license_ids for _, license_ids in actual] == [["BSD-3-Clause"]] * 3 + [
        ["ISC"],
        [],
    ]


def test_loads_custom_catalog_from_directory(spark, tmp_path):
    terms = ["1. The licensee is authorised.", "2. No more."]
    license_files = {"House+1.0.txt": terms, "Blank.txt": ["-"]}
    catalog_df = read_licenses(spark, write_text(tmp_path, license_files))
    docs_df = make_documents_df(
        spark, [(1, "(a) the LICENCEE is authorized\n(b) no more"), (2, "")]
    )
    assert collect_rows(scan_licenses(docs_df, catalog_df)) == [
        (1, ["House+1.0"], True, "other"),
        (2, *NO_LICENSE),
    ]
    assert collect_rows(scan_licenses(docs_df.limit(0), catalog_df)) == []


def test_query_detects_all_license_notices_in_sample(spark, sample_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc_id,
            [license_id for license_id, phrase in notices.items() if phrase in text],
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.document_licenses(spark, sample_dir)
    assert collect_rows(result_df, "doc_id", "licenses") == sort_rows(expected)
