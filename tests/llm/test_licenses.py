import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.llm.licenses import scan_licenses
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    uses_python_worker,
    with_colliding_columns,
)

# The copyright holders in these notices are fictitious.
_BSD = """/*
 * Copyright (c) 2020, Jo Example
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
{}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
 */"""
_THIRD_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software without restriction.
"""
_MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
_GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

CASES = {
    _BSD.format(_THIRD_CLAUSE): (["BSD-3-Clause"], "permissive"),
    _BSD.format(" *"): (["BSD-2-Clause"], "permissive"),
    _BSD.format(" * 3. Buy the author a coffee every day."): (
        ["unrecognized", "all-rights-reserved"],
        "proprietary",
    ),
    _MIT_GRANT + _MIT_NOTICE: (["MIT"], "permissive"),
    _MIT_NOTICE + _MIT_GRANT: (["unrecognized"], "unknown"),
    _GNU_HEADER.format("General Public", "3"): (["GPL-3.0-or-later"], "copyleft"),
    _GNU_HEADER.format("Lesser General Public", "2.1"): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "menu | home\nLicensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
    "Text is available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "LICENSE: cc-by-4.0": (["CC-BY-4.0"], "permissive"),
    "All rights reserved. Prose. Released under the MIT License.": (
        ["MIT", "all-rights-reserved"],
        "proprietary",
    ),
    "The photo has been dedicated to the public domain.": (
        ["public-domain"],
        "public-domain",
    ),
    "Licensed under the Example Corp Terms.": (["unrecognized"], "unknown"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "She studied at MIT and renewed her driving license under protest. Er kommt mit.": (
        [],
        "none",
    ),
    "filler words. " * 30_000
    + "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
}


@pytest.fixture(scope="module")
def scanned(spark) -> list:
    return sorted(
        scan_licenses(
            with_colliding_columns(corpus(spark, [*CASES, *EDGE_CASE_TEXTS]))
        ).collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_from_ordered_sentences(scanned, number):
    licenses, terms = list(CASES.values())[number]
    actual = scanned[number]
    assert (actual.licenses, actual.license, actual.terms) == (
        licenses,
        next(iter(licenses), None),
        terms,
    )


def test_reports_matched_sentences(scanned):
    assert scanned[1].sentence_ids == [
        "copyright",
        "reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
        "as-is",
    ]
    assert scanned[11].evidence == ["licensed under cc by nc 4 0"]


def test_detects_no_license_in_edge_case_texts_or_empty_corpus(spark, scanned):
    assert [tuple(row)[1:] for row in scanned[len(CASES) :]] == [
        (None, [], "none", [], [])
    ] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_query_flags_exactly_the_documents_with_license_notices(spark, market_dir):
    docs = pq.read_table(f"{market_dir}/documents.parquet").to_pandas()
    expected_ids = sorted(
        docs.doc_id[
            docs.text.str.contains("icensed under|Released under|All rights reserved")
        ]
    )
    result_df = queries.license_scan(spark, market_dir)
    assert (
        expected_ids
        and [
            doc_id
            for doc_id, name in sorted_tuples(result_df, "doc_id", "license")
            if name
        ]
        == expected_ids
    )
    assert not uses_python_worker(result_df)
