from collections import Counter

import pytest

from basketmill.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.helpers import (
    LONG_TEXT,
    collect_row_counts,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Sample notices based on the standard wording, with fictitious copyright holders.
BSD_2_CLAUSE = """\
/* Copyright (c) 2011, Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT_CLAUSE = """\
 * 3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software.
"""
MIT = """\
# © 2020 Example
# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GPL = """\
This program is free software; you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation; either version 2.1 of
the License, or (at your option) any later version.
"""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
CASES = {
    BSD_2_CLAUSE: ["BSD-2-Clause"],
    BSD_2_CLAUSE + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    f"{BSD_2_CLAUSE} Something else entirely.\n{ENDORSEMENT_CLAUSE}": ["BSD-2-Clause"],
    ENDORSEMENT_CLAUSE + BSD_2_CLAUSE: ["BSD-2-Clause"],
    MIT: ["MIT"],
    GPL: ["LGPL-2.1-or-later"],
    "Licensed under the Apache License, Version 2.0 (the 'License').": ["Apache-2.0"],
    "a | b | c\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Available under GPLv2 or later.": ["GPL-2.0-or-later"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "CC-BY-NC-4.0",
        ALL_RIGHTS_RESERVED,
    ],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "Copyright 2019 Example. All rights reserved.": [ALL_RIGHTS_RESERVED],
    "This text is in the public domain.": ["LicenseRef-Public-Domain"],
    "This is not licensed under the MIT License.": [],
    "They compared the MIT License with the GPL. Er kam mit.": [],
    "Anglers need a license.": [],
}


def test_detects_license_statements_and_ignores_mentions(spark):
    results = (
        scan_licenses(make_documents(spark, list(CASES))).orderBy("doc_id").collect()
    )
    assert dict(zip(CASES, (row.licenses for row in results))) == CASES


def test_reports_matched_spans_and_sentence_ids():
    text = f"😀 {generate_text(24)}\nReleased under the MIT License. Ask us for another license. The end."
    result = LicenseScanner().scan(text)
    [span] = result["spans"]
    assert text[span["start"] : span["end"]] == "Released under the MIT License."
    assert (result["sentence_ids"], result["n_unknown"]) == (
        ["under-MIT", "unknown"],
        1,
    )


def test_earlier_rule_takes_precedence():
    rules = [("first", "copyright reserved"), ("second", "reserved")]
    text = "Copyright 2019 Example. All rights reserved."
    assert LicenseScanner(rules).scan(text)["licenses"] == ["first"]
    assert LicenseScanner(rules[::-1]).scan(text)["licenses"] == ["second"]


@pytest.mark.parametrize("steps", ["no-such-sentence", "copyright* reserved?"])
def test_rejects_invalid_rules(steps):
    with pytest.raises(ValueError, match="rule"):
        LicenseScanner([("name", steps)])


def test_handles_edge_case_rows_and_empty_input(spark):
    licensed_text = (
        f"{LONG_TEXT}\nReleased under the MIT License.\nReleased under the MIT License."
    )
    rows = make_edge_case_rows([licensed_text])
    licenses_df = scan_licenses(with_conflicting_columns(make_documents(spark, rows)))
    assert collect_row_counts(
        licenses_df.selectExpr("doc_id", "licenses", "size(spans)")
    ) == Counter(
        (doc_id, ("MIT",), 2) if text == licensed_text else (doc_id, (), 0)
        for doc_id, text in rows
    )
    assert scan_licenses(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main",
            ["Apache-2.0", "MIT"],
        ),
        ("SPDX-License-Identifier: (GPL-2.0-only OR ISC)", ["GPL-2.0-only", "ISC"]),
        ("Dual licensed under the MIT and GPL licenses.", ["GPL", "MIT"]),
        (
            "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
            ["Apache-2.0", "MIT"],
        ),
        (
            "Released under GPL v2 or later and/or the MPL 2.0.",
            ["GPL-2.0-or-later", "MPL-2.0"],
        ),
        ("This is not licensed under the MIT or Apache 2.0 licenses.", []),
        ("Visitors are subject to MIT and city rules.", []),
        ("Released under the MIT License and tested with the GPL tools.", ["MIT"]),
    ],
)
def test_detects_all_licenses_in_multi_license_notices(text, expected):
    assert LicenseScanner().scan(text)["licenses"] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Dieses Werk steht unter der MIT-Lizenz.", ["MIT"]),
        ("Lizenziert unter der Apache-Lizenz, Version 2.0.", ["Apache-2.0"]),
        ("Ce texte est disponible sous licence CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Esta obra está bajo una licencia CC BY-NC 3.0.", ["CC-BY-NC-3.0"]),
        (
            "© 2020 Beispiel. Alle Rechte vorbehalten.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        ("TOUS DROITS RÉSERVÉS", ["LicenseRef-All-Rights-Reserved"]),
        ("Todos los derechos reservados.", ["LicenseRef-All-Rights-Reserved"]),
        ("Ce code n'est pas sous licence MIT.", []),
        ("Er steht unter der mit Efeu bewachsenen Mauer, ohne Lizenz.", []),
    ],
)
def test_detects_non_english_notices(spark, text, expected):
    assert scan_licenses(make_documents(spark, [text])).first().licenses == expected


# Abridged versions of the full license texts.
VERBATIM_COPY_NOTICE = """
Copyright (C) 2007 Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies of this license document.
"""
GPL_TEXT = f"""GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n{VERBATIM_COPY_NOTICE}
Some other software is covered by the GNU Lesser General Public License instead.
Each file should have at least the "copyright" line and a pointer to where the full notice is found.
You can modify it under the terms of the GNU General Public License, version 2 or later.
"""
FULL_TEXTS = {
    "GPL-2.0-only": GPL_TEXT,
    "LGPL-3.0-only": f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n{VERBATIM_COPY_NOTICE}",
    "AGPL-3.0-only": f"GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n{VERBATIM_COPY_NOTICE}",
    "GFDL": f"GNU Free Documentation License\nVersion 1.3, 3 November 2008\n{VERBATIM_COPY_NOTICE}",
    "Apache-2.0": """Apache License\nVersion 2.0, January 2004\n\n1. Definitions.
        "License" shall mean the terms and conditions for use, reproduction, and distribution.""",
    "MPL-2.0": """Mozilla Public License Version 2.0\n\n1.1. "Contributor"
        means each individual or legal entity that creates Covered Software.""",
    "EPL-2.0": """Eclipse Public License - v 2.0\n
        THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE.""",
    "CC0-1.0": """CC0 1.0 Universal\n\nStatement of Purpose\n\nThe laws of most jurisdictions
        throughout the world automatically confer exclusive Copyright and Related Rights.""",
    "CC-BY-SA-3.0": """Attribution-ShareAlike 3.0 Unported\n\nLicense\n\nTHE WORK (AS DEFINED
        BELOW) IS PROVIDED UNDER THE TERMS OF THIS CREATIVE COMMONS PUBLIC LICENSE.""",
    "CC-BY-NC-4.0": """Attribution-NonCommercial 4.0 International\n
        By exercising the Licensed Rights (defined below), You accept and agree to be bound.
        The text of the Creative Commons public licenses is dedicated to the public domain.""",
}


@pytest.mark.parametrize("name", FULL_TEXTS)
def test_identifies_full_license_text_by_title_and_opening(name):
    scanner, (title, body) = LicenseScanner(), FULL_TEXTS[name].split("\n\n", 1)
    assert scanner.scan(f"{title}\n\n{body}")["licenses"] == [name]
    assert scanner.scan(f"{title}\n\n{generate_text(24)}")["licenses"] == []


def test_detects_notices_between_full_license_texts():
    result = LicenseScanner().scan(f"\n\n{MIT}\n".join(FULL_TEXTS.values()))
    names = [span["license"] for span in result["spans"]]
    assert names[::2] == list(FULL_TEXTS) and set(names[1::2]) == {"MIT"}
