import textwrap
from importlib import resources
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct

from quotemill.llm import queries
from quotemill.llm.license_catalog import (
    RIGHTS_RESERVED,
    load_builtin_licenses,
    read_licenses,
)
from quotemill.llm.licenses import get_license_digests, scan_licenses
from tests.llm.corpus import collect_by_id, documents, make_prose
from tests.support import create_dataframe

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def read_license_text(license_id: str) -> str:
    return (
        resources.files("quotemill.llm") / "license_texts" / f"{license_id}.txt"
    ).read_text()


def test_detects_license_regardless_of_formatting(spark):
    # The copyright holders are fictitious.
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    expected = {
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019 Ann Example\r\n\r\n{mit}": "MIT",
        f"© Example Ltd\n{mit.upper().replace('SUBLICENSE', 'SUB-LICENCE')}": "MIT",
        textwrap.indent(
            "Copyright 2001-2004 Example\n" + textwrap.fill(mit, 31), " * "
        ): "MIT",
        f"Copyright (C) Example\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER", "OWNER"): "BSD-3-Clause",
        " ".join(bsd.split()).replace(" and ", " & ").replace('"', "”"): "BSD-3-Clause",
        textwrap.indent(
            read_license_text("Apache-2.0").replace("http:", "https:"), "# "
        ): "Apache-2.0",
        mit.replace("without restriction", "with restriction"): None,
        f"{mit}\nThe software shall not be used on Sundays.": None,
    }
    result = collect_by_id(scan_licenses(documents(spark, list(expected))))
    assert [result[n].text_license for n in range(len(expected))] == list(
        expected.values()
    )


def test_matches_custom_holder_names_but_not_modified_terms(spark):
    # The copyright holders are fictitious.
    mit, bsd = (
        " ".join(read_license_text(name).split()) for name in ("MIT", "BSD-3-Clause")
    )
    custom_bsd = bsd.replace("the copyright holder nor", "Example Inc. nor")
    custom_bsd = custom_bsd.replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE INC."
    )
    expected = {
        custom_bsd.replace(
            "THE COPYRIGHT HOLDER OR CONTRIBUTORS", "ANN EXAMPLE"
        ): "BSD-3-Clause",
        f"Copyright Example Foundation and others\n\n{mit}": "MIT",
        f"Copyright (c) 2019 Ann Example. {mit}": "MIT",
        custom_bsd.replace("without specific prior", "even with specific prior"): None,
        mit.replace("THE AUTHORS OR", f"THE AUTHORS {make_prose(1)} OR"): None,
    }
    result = collect_by_id(scan_licenses(documents(spark, list(expected))))
    assert [result[n].text_license for n in range(len(expected))] == list(
        expected.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_detects_long_licenses_when_reformatted_or_missing_appendix(spark):
    license_ids_by_file = {
        "Apache-2.0": "Apache-2.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    expected = {}
    for filename, license_id in license_ids_by_file.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        rewrapped = "\n\n".join(
            textwrap.fill(" ".join(x.split()), 90) for x in text.split("\n\n")
        )
        variants = (
            text,
            rewrapped,
            text.partition("END OF TERMS")[0],
            textwrap.indent(text, "# "),
        )
        expected |= dict.fromkeys(variants, license_id)
    result = collect_by_id(scan_licenses(documents(spark, list(expected))))
    assert [result[n].text_license for n in range(len(expected))] == list(
        expected.values()
    )


def test_notices_match_only_whole_lines_or_paragraphs(spark, as_if_large):
    two_notices = "released under the MIT licence\n// SPDX-License-Identifier: ISC"
    expected = {
        f"{make_prose(1)}\n{two_notices}": ["ISC", "MIT"],
        f"{make_prose(2)}\n\n{read_license_text('MPL-2.0')}\n{make_prose(3)}": [
            "MPL-2.0"
        ],
        f"{make_prose(4)}\nAll rights reserved.": [RIGHTS_RESERVED],
        f"{make_prose(5)}\nLicensed under a GPLv3.": ["GPL-3.0-only"],
        "This is not released under the MIT License.": [],
        "Copyright 2020 Example": [],
        "": [],
        None: [],
    }
    result = collect_by_id(scan_licenses(documents(spark, list(expected))))
    assert [result[n].licenses for n in range(len(expected))] == list(expected.values())
    assert all(row.text_license is None for row in result.values())
    assert all(row.has_license == bool(row.licenses) for row in result.values())


def test_builtin_licenses_have_distinct_digests(spark):
    grouped = get_license_digests(load_builtin_licenses(spark)).groupBy("digest")
    assert (
        grouped.agg(count_distinct("license_id").alias("ids"))
        .filter("ids > 1")
        .isEmpty()
    )


def test_custom_catalog_handles_duplicate_texts_and_invalid_entries(spark, tmp_path):
    for license_id in ("Own-2", "Own-1"):
        (tmp_path / f"{license_id}.txt").write_text("Do as you\nplease.")
    invalid_rows = [("Blank", "--"), (None, "x"), ("No", None)]
    invalid_df = create_dataframe(spark, "license_id string, text string", invalid_rows)
    catalog_df = read_licenses(spark, str(tmp_path)).union(invalid_df)
    result_df = scan_licenses(
        documents(spark, ["DO AS YOU PLEASE", "", "x"]), catalog_df
    )
    assert sorted(result_df.select("doc_id", "text_license", "licenses").collect()) == [
        (0, "Own-1", ["Own-1", "Own-2"]),
        (1, None, []),
        (2, None, []),
    ]


def test_license_query_finds_notices_in_sample_data(spark, data_root):
    notices = {
        "All rights reserved.": RIGHTS_RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    data_dir = str(data_root / "sf0.01")
    expected = {
        doc_id: sorted(
            {notices[line] for line in row.text.split("\n") if line in notices}
        )
        for doc_id, row in collect_by_id(
            queries.read_documents(spark, data_dir)
        ).items()
    }
    result_df = queries.document_licenses(spark, data_dir).select("doc_id", "licenses")
    assert any(expected.values()) and dict(result_df.collect()) == expected
