from __future__ import annotations

import pytest

from barscope.llm import queries
from barscope.llm.licenses import scan_licenses
from tests.llm.corpora import (
    create_df,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)

# Synthetic notices based on the standard wording of each license.
BSD = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software say so. "
BSD_ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software.
"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

LICENSES_BY_NOTICE = {
    BSD: ["BSD-2-Clause"],
    BSD + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    BSD_ENDORSEMENT_CLAUSE + BSD: ["BSD-2-Clause"],
    BSD + "Something else is said here. " + BSD_ENDORSEMENT_CLAUSE: ["BSD-2-Clause"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + WARRANTY_DISCLAIMER: [],
    "Title without a stop\nRELEASED UNDER THE MIT LICENCE\nmore": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
    "Distributed under the Apache Software License.": ["Apache"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 2.1.": [
        "LGPL-2.1"
    ],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "License: AGPLv3": ["AGPL-3.0"],
    "Published under the GNU GPL.": ["GPL"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "Licensed under CC BY 2.5.": ["CC-BY-2.5"],
    "This work is in the public domain.": ["Public-Domain"],
    "© 2020. Tous droits réservés.": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "It isn't released under the GPL.": [],
    "We compare the MIT License with the Apache License, Version 2.0.": [],
    "Released under mitigating circumstances.": [],
    "": [],
    None: [],
}

LICENSE_BY_STORED_LINE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


@pytest.mark.parametrize(
    "options", [{}, {"cues": [""]}], ids=["with cues", "every sentence"]
)
def test_detects_licenses_by_sentence_content_and_order(spark, options):
    rows = scan_licenses(
        create_df(spark, enumerate(LICENSES_BY_NOTICE)), **options
    ).collect()
    assert {row.text: row.licenses for row in rows} == LICENSES_BY_NOTICE
    unlicensed = {
        (row.license, row.license_category) for row in rows if not row.licenses
    }
    assert unlicensed == {(None, None)}


def test_detects_corpus_licenses_without_udfs_or_shuffles(spark, medium_tables):
    scanned_df = queries.stated_licenses(spark, medium_tables)
    expected = {
        doc["doc_id"]: {
            license_id
            for line, license_id in LICENSE_BY_STORED_LINE.items()
            if line in doc["text"]
        }
        for doc in read_parquet_rows(medium_tables, "documents")
    }
    assert {row.doc_id: set(row.licenses) for row in scanned_df.collect()} == expected
    assert not any(
        operator in get_physical_plan(scanned_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_selects_most_restrictive_license_in_long_text(spark):
    text = "Released under the MIT License. " + "Plain words. " * 100_000
    text += "Licensed under the MPL 2.0\nLicensed under GPL v3. Released under the MIT License."
    docs = with_conflicting_columns(create_df(spark, [(None, text)] * 2))
    first, duplicate = scan_licenses(docs).drop("text").collect()
    assert first == duplicate and first.key == "mine"
    assert first.licenses == ["MIT", "MPL-2.0", "GPL-3.0"]
    assert first.license_sentences == [
        "under_MIT",
        "under_MPL-2.0",
        "under_GPL-3.0",
        "under_MIT",
    ]
    assert (first.license, first.license_category) == ("GPL-3.0", "copyleft")


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [])).collect() == []
