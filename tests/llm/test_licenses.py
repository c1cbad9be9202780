"""Tests for license detection. The notices and copyright holders are synthetic."""

import pytest

from perturbspark.llm import jobs
from perturbspark.llm.license_catalogue import LicenseCatalogue, LicenseRule
from perturbspark.llm.licenses import scan_licenses
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_prose
from tests.support import index_by_key, get_physical_plan, to_sorted_rows

COPYRIGHT_NOTICE = "Copyright (c) 2020 Example, Inc. All rights reserved.\n\n"
BSD_GRANT = "Redistribution and use in source and binary forms are permitted provided that these conditions are met:\n"
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above notice.\n"
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software.\n"
WRAPPED_MIT = """/* Permission is hereby granted, free of charge, to any
 * person obtaining a copy of this software to deal in it.
 *
 * The above copyright notice and this
 * permission notice shall be included in all copies. */"""
GNU_NOTICE_TEMPLATE = "You can modify it under the terms of the GNU {}General Public License as published by its stewards; {}."

CASES = {
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    COPYRIGHT_NOTICE
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + make_prose(1)
    + " "
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ([], "unknown"),
    WRAPPED_MIT: (["MIT"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "# SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["GPL-2.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format(
        "", "either version 3 of the License, or (at your option) any later version"
    ): (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Lesser ", "version 2.1"): (
        ["LGPL-2.1-only"],
        "weak-copyleft",
    ),
    "Distributed under GPLv2.": (["GPL-2.0-only"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "Code is under the MIT License. Text is under CC BY-NC 4.0. Data is under the MIT License.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    COPYRIGHT_NOTICE: (["All-Rights-Reserved"], "proprietary"),
    make_prose(2, 50_000)
    + "\nThis work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public-domain",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Homemade Terms, version 2.": ([], "unknown"),
    "She studied at MIT under a grant, and renewed her driving license in version 3 of the story.": (
        [],
        "none",
    ),
}


@pytest.fixture(scope="module")
def found(table, cluttered):
    licenses_df = scan_licenses(cluttered(table(list(enumerate(CASES)), DOCS_SCHEMA)))
    return index_by_key(licenses_df.select("doc_id", "licenses", "category", "license"))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(found, number):
    licenses, category = list(CASES.values())[number]
    assert found[number] == (licenses, category, licenses[-1] if licenses else None)


def test_edge_case_rows_have_no_license(table):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    assert to_sorted_rows(scan_licenses(table(rows, DOCS_SCHEMA))) == [
        (None, None, "none", [], [])
    ] * len(rows)
    assert scan_licenses(table([], DOCS_SCHEMA)).isEmpty()


def test_supports_custom_catalogue(table):
    sentences = {
        "keep": "keep this notice",
        "tea": "buy me a tea",
        "cake": "buy me a cake",
    }
    catalogue = LicenseCatalogue(
        ["notice", "buy"],
        sentences,
        [LicenseRule("Teaware", "permissive", "keep tea|cake")],
    )
    docs = table(
        [
            (1, "Keep this notice. Buy me a cake!"),
            (2, "Buy me a tea. Keep this notice."),
        ],
        DOCS_SCHEMA,
    )
    assert to_sorted_rows(
        scan_licenses(docs, catalogue).select("doc_id", "license")
    ) == [(1, "Teaware"), (2, None)]


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_data):
    plan = get_physical_plan(jobs.find_licenses(spark, sample_data))
    assert "Exchange" not in plan and "Python" not in plan
