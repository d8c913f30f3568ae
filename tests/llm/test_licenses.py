import textwrap
from importlib.resources import files
from itertools import product
from pathlib import Path

import pytest

from brinkwatch.llm import queries
from brinkwatch.llm.license_catalog import read_license_folder, standard_licenses
from brinkwatch.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_query_plan, get_sample_dir

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def read_license_text(name: str) -> str:
    return files("brinkwatch.llm").joinpath("license_texts", f"{name}.txt").read_text()


def test_full_text_match_ignores_formatting_but_not_wording(spark, any_size):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    # The copyright holders are fictional.
    cases = {
        mit.upper(): "MIT",
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 Some One\r\nAll rights reserved.\r\n{mit}": "MIT",
        textwrap.indent(
            textwrap.fill(mit.replace(" and ", " & ").replace('"', "”"), 21), " * "
        ): "MIT",
        "© Example Ltd\n"
        + bsd.replace("HOLDER", "OWNER")
        .replace("1.", "(a)")
        .replace("2.", "*"): "BSD-3-Clause",
        read_license_text("Apache-2.0").replace("http:", "https:"): "Apache-2.0",
        mit.replace("sublicense", "sub-licence"): "MIT",
        mit.replace("without restriction", "with restriction"): None,
        mit + "Not for commercial use.": None,
    }
    actual = collect_by_key(
        scan_licenses(make_corpus(spark, list(cases)), standard_licenses(spark)),
        "doc_id",
    )
    assert [actual[n].text_license for n in range(len(cases))] == list(cases.values())


def test_strips_copyright_statement_but_keeps_rest_of_line(spark):
    mit = read_license_text("MIT")
    # The copyright holders are fictional.
    statements = [
        "Copyright The Example Authors",
        "Copyright Example Inc. 2019",
        "Copyright (c) 2018-2020 Jo Q. Example <jo@example.no>",
        "copyright 2020 jdoe and contributors.",
        "© 2021 Example & Co. All rights reserved.",
    ]
    one_line, cases = " ".join(mit.split()), {}
    for statement, apply_case in product(statements, (str, str.upper)):
        variants = [
            f"{statement}\n\n{mit}",
            f"{statement} {one_line}",
            f"{mit}\n{statement}",
        ]
        cases |= dict.fromkeys(map(apply_case, variants), "MIT")
    cases[f"MIT License Copyright (c) 2020 Some One {one_line}"] = "MIT"
    for restriction in (
        ". Commercial use is forbidden.",
        ". Military applications excluded.",
        ", not for resale",
    ):
        cases[f"{mit}\nCopyright 2020 A B{restriction}"] = None
    cases |= {
        f"// SPDX-License-Identifier: {name}": name
        for name in ("GPL-3.0-or-later", "GPL-2.0-only")
    }
    actual = collect_by_key(
        scan_licenses(make_corpus(spark, list(cases)), standard_licenses(spark)),
        "doc_id",
    )
    assert {
        text[:50] + text[-50:]
        for n, text in enumerate(cases)
        if actual[n].text_license != cases[text]
    } == set()


def test_report_detects_license_notices_in_sample_data(spark):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }

    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    sample_dir = get_sample_dir("sf0.01")
    license_by_notice = {normalize(notice): name for notice, name in notices.items()}
    actual = collect_by_key(queries.document_licenses(spark, sample_dir), "doc_id")
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        lines = set(map(normalize, doc.text.splitlines()))
        assert actual[doc.doc_id].licenses == sorted(
            license_by_notice[line] for line in lines & license_by_notice.keys()
        )
    assert any(row.licenses for row in actual.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the licence texts that Debian installs",
)
def test_long_licenses_match_by_digest_with_or_without_appendix(spark):
    cases = {}
    for (
        name
    ) in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split():
        text = (SYSTEM_LICENSES_DIR / name).read_text()
        spdx_id = name if "." in name else f"{name}.0"
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases |= dict.fromkeys(
            [text, textwrap.indent(terms.replace("License", "Licence"), "# ")], spdx_id
        )
        cases[text.replace(" not ", " ", 1)] = None
    actual = collect_by_key(
        scan_licenses(make_corpus(spark, list(cases)), standard_licenses(spark)),
        "doc_id",
    )
    assert [actual[n].text_license for n in range(len(cases))] == list(cases.values())


def test_notices_match_only_whole_lines(spark):
    texts = [
        "Intro\nLicensed under CC BY-NC 4.0.\nmore\n// SPDX-License-Identifier: MPL-2.0",
        "This work is licenced under the GNU General Public Licence, version 3.",
        "Copyright 2001 Nobody. All rights reserved.\nSome text",
        "It was never released under the MIT License.",
    ]
    scanned_df = scan_licenses(make_corpus(spark, texts), standard_licenses(spark))
    assert [row.licenses for row in sorted(scanned_df.collect())] == [
        ["CC-BY-NC-4.0", "MPL-2.0"],
        ["GPL-3.0"],
        ["LicenseRef-All-Rights-Reserved"],
        [],
    ]
    assert "Python" not in get_query_plan(scanned_df)


def test_custom_catalog_with_edge_case_rows_and_empty_tables(spark, tmp_path):
    for name, text in {
        "Own-1.0": "Do as you please.",
        "Own-2.0": "DO as you please!",
        "Blank": "\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalog_df = read_license_folder(spark, str(tmp_path))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 250_000),
        (None, "do as\nyou please"),
        (None, "do as\nyou please"),
    ]
    actual = collect_by_key(
        scan_licenses(
            with_conflicting_columns(
                make_corpus(spark, texts), "license", "digest", "lines"
            ),
            catalog_df,
        ),
        "doc_id",
    )
    assert len(actual) == len(texts) - 1
    assert {doc_id: row.licenses for doc_id, row in actual.items() if row.licenses} == {
        None: ["Own-1.0"]
    }
    assert scan_licenses(make_corpus(spark, []), catalog_df).collect() == []
    assert (
        scan_licenses(make_corpus(spark, ["text"]), catalog_df.limit(0))
        .first()
        .licenses
        == []
    )
