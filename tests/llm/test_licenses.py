import re

import pytest

from storegauge.llm import queries
from storegauge.llm.license_rules import (
    REWRITES,
    RULES,
    SENTENCE_PATTERNS,
    UNRECOGNISED,
)
from storegauge.llm.licenses import scan_licenses
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_random_text,
    read_sample_rows,
    with_clashing_columns,
)

# These notices quote public licenses. The copyright holders are fictitious.
BSD_USE = """ * Copyright 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
BSD_ENDORSE = """ * 4. Neither the name of Example nor the names of its contributors may be used
 *    to endorse or promote products derived from this software.
"""
MIT_PERMISSION = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it without restriction:
#
"""
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included.\n"
)
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GNU_NOTICE_TEMPLATE = """// This is free software: you can redistribute it and/or modify it under the terms of
// the GNU {} Public License as published by the Free Software Foundation, either
// version {} of the License, or (at your option) any later version."""

CASES = {
    BSD_USE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_USE + BSD_BINARY + BSD_ENDORSE: (["BSD-3-Clause"], "permissive"),
    BSD_USE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_ENDORSE: (["BSD-4-Clause"], "permissive"),
    BSD_BINARY + BSD_USE.replace("All rights reserved.", ""): ([], "unknown"),
    MIT_PERMISSION + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_PERMISSION + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_PERMISSION + "It shall be used for good. " + MIT_NOTICE: ([], "unknown"),
    GNU_NOTICE_TEMPLATE.format("General", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser General", 2.1): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Affero General", 3): (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "Distributed under the GPLv2": (["GPL-2.0"], "copyleft"),
    "Intro\nRELEASED UNDER THE MIT LICENCE\nMore": (["MIT"], "permissive"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "This file is subject to the terms of the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Released under the GPLv2. Use GPL 2 or any later one.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Made available under the Eclipse Public License 2.0.": (["EPL-2.0"], "copyleft"),
    "License: BSD-2-Clause. License: new BSD. License: BSD. License: ISC": (
        ["BSD-2-Clause", "BSD-3-Clause", "BSD", "ISC"],
        "permissive",
    ),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that this notice appears.": (
        ["ISC"],
        "permissive",
    ),
    "Permission is granted to anyone to use this software for any purpose.\n1. The origin of this"
    " software must not be misrepresented.": (["Zlib"], "permissive"),
    "Released under CC0. Released under the Unlicense. It is dedicated to the public domain.": (
        ["CC0-1.0", "Unlicense", "Public-Domain"],
        "public-domain",
    ),
    "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "Available under the Creative Commons Attribution-ShareAlike License 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under CC BY-ND": (["CC-BY-ND"], "no-derivatives"),
    "Licensed under CC BY-NC-SA 2.5. Licensed under CC-BY-NC-ND-4.0.": (
        ["CC-BY-NC-SA-2.5", "CC-BY-NC-ND-4.0"],
        "non-commercial",
    ),
    "Licensed under CC BY-NC 4.0. Code is released under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    "All rights reserved. Other text. Released under the MIT License.": (
        ["All-Rights-Reserved", "MIT"],
        "reserved",
    ),
    "This is not licensed under the MIT License.": ([], "none"),
    "No part of this work is released under the MIT License.": ([], "none"),
    "This code is not currently licensed under the MIT License.": ([], "none"),
    "It isn't, however, licensed under the GPL. None of it is in the public domain.": (
        [],
        "none",
    ),
    "It has no warranty and is released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Do not edit\n# This file is licensed under the ISC license": (
        ["ISC"],
        "permissive",
    ),
    "Not released under the MIT License but licensed under the GPL.": (
        ["GPL"],
        "copyleft",
    ),
    "The book was published under the MIT Press imprint.": ([], "none"),
    "Licensed under version 3 of the GNU General Public License.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "SPDX-License-Identifier: BSD-4-Clause\nimport os": (
        ["BSD-4-Clause"],
        "permissive",
    ),
    "SPDX-License-Identifier: MIT-0": (["MIT-0"], "permissive"),
    "/* SPDX-License-Identifier: GPL-2.0+ */": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-Warranty": (
        ["Unknown"],
        "unknown",
    ),
    "Licensed under the Business Source License 1.1.": (["Unknown"], "unknown"),
    "Released under the MIT License. Data is licensed under the Example Data License.": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    "The contents of this file are subject to the Mozilla Public License Version 1.1. Other text."
    " Portions created by Example are Copyright (C) 2001. All Rights Reserved.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "Permission is granted to copy, distribute and/or modify this document\nunder the terms of the"
    " GNU Free Documentation License, Version 1.3; with no Invariant Sections.": (
        ["GFDL-1.3"],
        "copyleft",
    ),
    "She studied at MIT and wrote about the Apache License.": ([], "none"),
    "Released under pressure. MIT License costs rose.": ([], "none"),
    generate_random_text(1, 5).replace(" ", ". ") * 20_000
    + ". All rights reserved.": (
        ["All-Rights-Reserved"],
        "reserved",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(make_documents(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=lambda text: text[-30:])
def test_classifies_license_notice(scanned, text):
    assert (scanned[text].licenses, scanned[text].license_terms) == CASES[text]


def reference_licenses(text: str) -> list[str]:
    """Try every pattern on every sentence and every rule at every position, with no prefilter."""
    entries = []
    boundary_pattern = r"[.!?](?<!\bv\.)(?<!\bver\.)(?<!\binc\.)\s|\n[ \t\r*#/;-]*\n"
    for sentence in filter(
        re.compile("[a-z]{2}").search, re.split(boundary_pattern, text.lower())
    ):
        for pattern, replacement in REWRITES:
            sentence = re.sub(pattern, replacement.replace("$", "\\"), sentence)
        normalized = " ".join(re.findall(r"(?:[a-z0-9]|(?<=\d)\.(?=\d))+", sentence))
        matches = sorted(
            (match.start(), name, "".join(match.groups("")))
            for name, pattern in SENTENCE_PATTERNS.items()
            if (match := re.search(rf"\b{pattern}\b", normalized))
        )
        preferred_matches = [
            entry for entry in matches if entry[1] != UNRECOGNISED
        ] or matches
        entries += [entry[1:] for entry in preferred_matches] or [("other", "")]
    for rule in RULES:
        names = rule.sentences.split()
        for i in range(len(entries)):
            if [name for name, _ in entries[i : i + len(names)]] == names:
                version = entries[i][1] and f"-{float(entries[i][1])}"
                start = i - (i > 0 and entries[i - 1][0] == "reserved")
                for j in range(start, i + len(names)):
                    entries[j] = ("read", rule.license.format(v=version))
    return list(dict.fromkeys(license for name, license in entries if name == "read"))


def test_concatenated_notices_match_reference_implementation(spark):
    notices = [text for text in CASES if len(text) < 1000]
    texts = [f"{first}\n\n{second}" for first in notices for second in notices[::7]]
    for row in scan_licenses(make_documents(spark, enumerate(texts))).collect():
        assert row.licenses == reference_licenses(row.text), row.text


def test_every_sentence_pattern_passes_prefilter_and_is_used_by_a_rule(scanned):
    matched_names = {
        name.split("-")[0] for row in scanned.values() for name in row.license_sentences
    }
    assert (
        matched_names
        == set(SENTENCE_PATTERNS)
        == {name for rule in RULES for name in rule.sentences.split()}
    )


def test_query_detects_sample_licenses_without_python_udfs_or_shuffle(spark, data_root):
    notices = {
        "MIT": "Released under the MIT License.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    result_df = queries.document_licenses(spark, str(data_root / "sf0.01"))
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Exchange")
    )
    licenses_by_id = dict(result_df.select("doc_id", "licenses").collect())
    for doc_id, text in read_sample_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        assert {name for name in notices if notices[name] in text} <= set(
            licenses_by_id[doc_id].split(",")
        )
        assert (
            "licen" in text.lower()
            or "reserved" in text.lower()
            or not licenses_by_id[doc_id]
        )


def test_edge_case_rows_and_empty_table(spark):
    documents_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    assert bag(scan_licenses(documents_df), "license_terms") == {
        ("none",): len(make_edge_case_rows())
    }
    assert not scan_licenses(make_documents(spark, [])).collect()
