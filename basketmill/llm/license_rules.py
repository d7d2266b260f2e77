"""Sentence patterns and sentence-sequence rules for license detection.

Patterns match normalised sentences: lowercase, space-separated words and version numbers, with
"license" as the canonical spelling and "copyright" in place of the symbol. Licenses use their SPDX
identifiers. Full texts are recognised in English, short notices also in German, French and Spanish.
"""

from itertools import product

# Prefilter: every known sentence contains one of these stems, so other sentences can be skipped.
KEYWORDS = (
    r"licen[cs]|copyright|©|\(c\)|rights|permission|permitted|warrant|redistribut|public\s+domain"
    r"|creative\s*commons|\bcc[\s-]?(by|0)|gpl|free\s+software|endorse|advertising\s+materials"
    r"|\b(bsd|isc|[em]pl|bsl|apache|expat)\b|(?-i:\bMIT\b)|lizenz|vorbehalten|réservés|reservados"
    r"|attribution|contributor\W+means"
)
# Unrecognised sentences containing one of these words are flagged for review.
LEGAL_WORDS = r"\b(licensed?|copyright|redistribut\w+|warrant(y|ies))\b"
NEGATION = r"\b(not|never|no longer|isn t|cannot|nicht|pas|no está|no se)( \w+){0,2} $"

# A sentence with this phrase followed by a license name is tagged "under-<license>".
GRANT = (
    r"(?:(?:(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|subject to|covered by|governed by)(?: the terms(?: and conditions)? of)?"
    r"|(?:lizenziert|steht|veröffentlicht) unter|(?:sous|bajo)(?: la| une| una)? license"
    r"|spdx license identifier|^license)(?: (?:either|both)(?: of)?)?(?: the| an?| der| einer)? "
)
# Matches the conjunction between license names in a sentence that grants multiple licenses.
ADDITIONAL_GRANT = (
    r"(?: only| international)?(?: license)?(?: (?:and|or|und|oder|et|ou|y|o))+"
    r"(?: at your option)?(?: under)?(?: the| an?| der)? "
)

_VERSION = r"(?:version |v ?)?"
# Ambiguous acronyms match only before "license", another license name or the end of the sentence.
_LICENSE_SUFFIX = (
    r"(?: licenses?|$|(?=(?: and| or)+(?: the)? (?:apache|[al]?gpl|gnu|bsd|isc|mit|[em]pl|cc0?"
    r"|unlicense)(?:\b|v\d)))"
)
_FSF_CLAUSE = r"(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"
_GNU_LICENSES = {
    "GPL": ("general public license", ("1.0", "2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license", ("3.0",)),
}
_CC_TERMS = {
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_KINDS = ("NC-SA", "NC-ND", "NC", "SA", "ND", "")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?(?!\.\d)" if minor == "0" else rf"{major}\.{minor}"


def _gnu_names() -> dict[str, str]:
    patterns = {}
    for family, (title, versions) in _GNU_LICENSES.items():
        acronym = family.lower()
        name_pattern = f"(?:gnu )?(?:{title}(?: {acronym})?|{acronym}(?: license)?)"
        for version in versions:
            versioned_pattern = (
                f"{name_pattern} ?{_FSF_CLAUSE}{_VERSION}{_version_pattern(version)}"
            )
            patterns[f"{family}-{version}-or-later"] = versioned_pattern + _OR_LATER
            patterns[f"{family}-{version}-only"] = versioned_pattern
        patterns[family] = name_pattern
    return patterns


def _creative_commons_terms(kind: str) -> str:
    return "".join(f" (?:{t.lower()}|{_CC_TERMS[t]})" for t in kind.split("-") if t)


def _creative_commons_texts() -> dict[str, tuple[str, str]]:
    return {
        "-".join(filter(None, ["CC-BY", kind, version])): (
            "^(?:creative commons )?(?:legal code )?"
            f"attribution{_creative_commons_terms(kind)} {_version_pattern(version)}",
            "... cc-opening",
        )
        for kind, version in product(_CC_KINDS, _CC_VERSIONS)
    }


def _creative_commons_names() -> dict[str, str]:
    patterns = {}
    for kind, version in product(_CC_KINDS, (*_CC_VERSIONS, "")):
        terms = _creative_commons_terms(kind)
        version_suffix = (
            f"(?: license)? {_VERSION}{_version_pattern(version)}" if version else ""
        )
        license_id = "-".join(filter(None, ["CC-BY", kind, version]))
        patterns[license_id] = (
            f"(?:cc|creative commons) (?:by|attribution){terms}{version_suffix}"
        )
    return patterns


# Name pattern for each license. The first match wins, so less specific patterns come later.
NAMES = {
    "Apache-2.0": rf"apache(?: software)?(?: license)? {_VERSION}{_version_pattern('2.0')}",
    "Apache-1.1": rf"apache(?: software)?(?: license)? {_VERSION}{_version_pattern('1.1')}",
    "MIT": f"(?:mit|expat){_LICENSE_SUFFIX}",
    "ISC": f"isc{_LICENSE_SUFFIX}",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD": r"bsd(?: style)? license",
    "MPL-2.0": rf"(?:mozilla public license|mpl) {_VERSION}{_version_pattern('2.0')}",
    "EPL-2.0": rf"(?:eclipse public license|epl) {_VERSION}{_version_pattern('2.0')}",
    "BSL-1.0": r"(?:boost software license|bsl 1\.0)",
    "GFDL": r"gnu free documentation license",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"(?:cc ?0|creative commons (?:zero|cc0))",
    **_gnu_names(),
    **_creative_commons_names(),
}

_GNU_OPENING = "copyright* prose* gnu-verbatim"
_GNU_TITLES = {
    "GPL-1.0": "gnu general public license version 1 february 1989",
    "GPL-2.0": "gnu general public license (?:gpl )?version 2 june 1991",
    "GPL-3.0": "gnu general public license version 3 29 june 2007",
    "LGPL-2.0": "gnu library general public license version 2 june 1991",
    "LGPL-2.1": r"gnu lesser general public license version 2\.1 february 1999",
    "LGPL-3.0": "gnu lesser general public license version 3 29 june 2007",
    "AGPL-3.0": "gnu affero general public license version 3 19 november 2007",
}
# Title pattern and required opening of each full license text. A title alone is only a mention.
_LICENSE_TEXTS = {
    "Apache-2.0": (r"apache license version 2\.0 january 2004", "... apache-opening"),
    "Apache-1.1": (
        r"^(?:the )?apache software license version 1\.1",
        "copyright* reserved? bsd-grant bsd-source bsd-binary",
    ),
    "MPL-1.1": (r"^mozilla public license version 1\.1", "... mpl-opening"),
    "MPL-2.0": (r"^mozilla public license version 2\.0", "... mpl-opening"),
    "EPL-1.0": (rf"^eclipse public license {_VERSION}1\.0", "... epl-opening"),
    "EPL-2.0": (rf"^eclipse public license {_VERSION}2\.0", "... epl-opening"),
    "BSL-1.0": (
        r"boost software license version 1\.0 august 17th 2003",
        "boost-opening",
    ),
    "GFDL": (
        r"gnu free documentation license version 1\.\d (?:\d+ )?\w+ 200\d",
        _GNU_OPENING,
    ),
    "CC0-1.0": (
        r"^(?:creative commons )?(?:legal code )?cc0 1\.0 universal",
        "... cc0-opening",
    ),
    **{f"{name}-only": (title, _GNU_OPENING) for name, title in _GNU_TITLES.items()},
    **_creative_commons_texts(),
}
TITLES = {f"title-{name}": title for name, (title, _) in _LICENSE_TEXTS.items()}

# Patterns for the sentences in license texts and notices, keyed by sentence identifier.
CLAUSES = {
    "copyright": r"(?:copyright (?:copyright |c )?|^c )\d{4}",
    "reserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
    "public-domain": r"(?:is|are|released|dedicated|placed) (?:in|into|to) the public domain",
    "unencumbered": r"this is free and unencumbered software released into the public domain",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "as-is": r"(?:is provided (?:by .{1,80} )?|is distributed on an )as is",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-terms": r"see the license for the specific language governing permissions",
    "gnu-hope": r"is distributed in the hope that it will be useful but without any warranty",
    "gnu-details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "mpl-copy": r"if a copy of the mpl was not distributed with this file",
    "apache-opening": r"license shall mean the terms and conditions for use reproduction",
    "boost-opening": r"permission is hereby granted free of charge to any person or organization",
    "gnu-verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license",
    "gnu-example": r"the copyright line and a pointer to where the full notice is found",
    "mpl-opening": r"contributor means each (?:individual or legal )?entity that creates",
    "mpl-example": r"portions created by are copyright",
    "epl-opening": r"the accompanying program is provided under the terms of this eclipse public",
    "cc0-opening": r"the laws of most jurisdictions throughout the world automatically confer",
    "cc-opening": (
        "by exercising the licensed rights defined below you accept"
        "|the work as defined below is provided under the terms of this creative commons public"
    ),
    "cc-wording": r"the creative commons public licenses is dedicated to the public domain",
    **TITLES,
}

_NOTICE = "copyright* reserved?"
_BSD = f"{_NOTICE} bsd-grant bsd-source bsd-binary"
_TRAILERS = {
    "Apache": "apache-compliance? apache-copy? as-is? apache-terms?",
    "MPL": "mpl-copy?",
    **dict.fromkeys(_GNU_LICENSES, "gnu-hope? gnu-details? gnu-copy?"),
}

# Each rule pairs a license with a sequence of sentence identifiers: "?" means optional, "*" means
# zero or more, and "..." skips sentences other than titles. Rules run in order and consume what
# they match, so a BSD license does not also match a shorter variant or "all rights reserved".
# Full-text rules also consume the example notice at the end of the license.
RULES = [
    *(
        (
            f"{name}-only",
            f"title-{name}-only {_GNU_OPENING} ... gnu-example prose* unknown* copyright*"
            f" under-{name}-or-later {_TRAILERS['GPL']}",
        )
        for name in _GNU_TITLES
    ),
    ("MPL-1.1", "title-MPL-1.1 ... mpl-example reserved"),
    *(
        (name, f"title-{name} {opening}")
        for name, (_, opening) in _LICENSE_TEXTS.items()
    ),
    ("BSD-4-Clause", f"{_BSD} bsd-advertising bsd-endorsement as-is?"),
    ("BSD-3-Clause", f"{_BSD} bsd-endorsement as-is?"),
    ("BSD-2-Clause", f"{_BSD} as-is?"),
    ("MIT", f"{_NOTICE} mit-grant mit-notice as-is?"),
    ("MIT-0", f"{_NOTICE} mit-grant as-is"),
    ("ISC", f"{_NOTICE} isc-grant as-is?"),
    ("Unlicense", "unencumbered"),
    *(
        (name, f"{_NOTICE} under-{name} {_TRAILERS.get(name.split('-')[0], '')}")
        for name in NAMES
    ),
    ("LicenseRef-Public-Domain", "public-domain"),
    ("LicenseRef-All-Rights-Reserved", "copyright* reserved"),
]
