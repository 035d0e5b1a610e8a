"""Sentence patterns and matching rules for license detection.

Sentence patterns match normalized text: lowercased, with each run of non-alphanumeric characters replaced by a space.
"""

# Prefilter: every known sentence contains one of these keywords, so texts without any skip sentence splitting.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "copyright",
    "reserved",
    "permission",
    "redistribution",
    "warrant",
    "domain",
)

# Sentences from standard license texts and headers. The first matching pattern takes precedence.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "endorse or promote products derived from this software without specific prior",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "apache-copy": "you may obtain a copy of the license at",
    "as-is": "software is provided(?: [a-z]+){0,8} as is(?: [a-z]+){0,8} warrant(?:y|ies)",
    "dedication": "(?<!not )(?:dedicated|released|placed) (?:to|into|in) the public domain",
    "reserved": "(?<!not )all rights reserved",
    "copyright": "^copyright (?:c|[0-9]{4})",
}

# Phrases that introduce a license grant and precede the license name.
_GRANT_VERBS = (
    "licen[cs]ed|released|distributed|published|available|provided|offered|modify it"
)
GRANT_PATTERN = (
    f"(?:{_GRANT_VERBS}) under(?: the terms of)?|licenses this file to you under"
    "|source code form is subject to the terms of|spdx license identifier|^licen[cs]e"
)
NEGATED_GRANT_PATTERN = (
    f"(?:not|never|no longer|[a-z]+n t)(?: be| been)? (?:{_GRANT_VERBS}) under"
)
UNLISTED_GRANT_PATTERN = "licen[cs]ed under|spdx license identifier"

# Name pattern and versions for each GNU license family.
_GNU_LICENSES = {
    "GPL": ("(?:gnu )?(?:general public licen[cs]e|gpl)", ("2.0", "3.0")),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": ("(?:gnu )?(?:affero general public licen[cs]e|agpl)", ("3.0",)),
}
# Creative Commons license elements, their valid combinations, and versions.
_CC_ELEMENTS = {
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv(?:s|atives|ative works)",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?: version | ?v ?| ){major}" + (
        "(?: 0)?(?! [1-9]\\b)" if minor == "0" else f" {minor}"
    )


def _build_gnu_patterns() -> dict[str, str]:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    or_later = "(?: [a-z0-9]+){0,8} later"
    patterns = {}
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        for version in versions:
            patterns[f"{family}-{version}-only"] = (
                f"{name_pattern}{publisher}{_build_version_pattern(version)}(?!{or_later})"
            )
            patterns[f"{family}-{version}-or-later"] = (
                f"{name_pattern}{publisher}{_build_version_pattern(version)}{or_later}"
            )
        patterns[family] = f"{name_pattern}(?!{publisher}(?: version | ?v ?| )[23]\\b)"
    return patterns


def _build_creative_commons_patterns() -> dict[str, str]:
    patterns = {}
    for kind in _CC_KINDS:
        elements = "".join(
            f" (?:{_CC_ELEMENTS[element]})" for element in kind.split("-")[1:]
        )
        name_pattern = f"(?:cc|creative commons) (?:by|attribution){elements}"
        patterns |= {
            f"CC-{kind}-{version}": name_pattern + _build_version_pattern(version)
            for version in _CC_VERSIONS
        }
        patterns[f"CC-{kind}"] = (
            f"{name_pattern}(?! (?:{'|'.join(_CC_ELEMENTS.values())}|(?:version |v ?)?[2-4])\\b)"
        )
    return patterns


# Patterns matching each license's name within a grant sentence.
LICENSE_NAME_PATTERNS = {
    "MIT": "mit",
    "ISC": "isc",
    "Apache-2.0": f"apache(?: software)?(?: licen[cs]e)?{_build_version_pattern('2.0')}",
    "BSD-2-Clause": "bsd 2 clause|(?:2 clause|simplified) bsd",
    "BSD-3-Clause": "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0|creative commons (?:cc0|zero)",
    "MPL-2.0": f"(?:mozilla public licen[cs]e|mpl){_build_version_pattern('2.0')}",
    "EPL-2.0": f"(?:eclipse public licen[cs]e|epl){_build_version_pattern('2.0')}",
    "GFDL": "gnu free documentation licen[cs]e|gfdl",
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# Rules match sequences of sentence IDs, each followed by a space. Earlier rules consume the sentences they match,
# so "all rights reserved" in a license's copyright header is not reported as a separate match.
_HEADER_PATTERN = "(?:copyright ){0,9}(?:reserved )?"
RULES = (
    (
        "BSD-3-Clause",
        f"{_HEADER_PATTERN}bsd-grant bsd-source bsd-binary bsd-endorsement ",
    ),
    ("BSD-2-Clause", f"{_HEADER_PATTERN}bsd-grant bsd-source bsd-binary as-is "),
    ("MIT", f"{_HEADER_PATTERN}mit-grant mit-notice "),
    ("ISC", f"{_HEADER_PATTERN}isc-grant as-is "),
    ("Zlib", f"{_HEADER_PATTERN}as-is (?:[?] )?zlib-grant "),
    ("Apache-2.0", f"{_HEADER_PATTERN}grant:Apache-2[.]0 apache-copy "),
    ("Unlicense", "unlicense-grant "),
    ("$1", "grant:([^ ]+) "),
    ("public-domain", "dedication "),
    ("unrecognized", "[a-z]+-grant "),
    ("all-rights-reserved", "reserved "),
)

# License categories, matched by license name and ordered from most to least restrictive.
TERMS_PATTERNS = {
    "proprietary": "^all-rights-reserved",
    "unknown": "^unrecognized",
    "non-commercial": "-NC",
    "no-derivatives": "-ND",
    "copyleft": "GPL|GFDL|MPL|EPL|-SA",
    "permissive": "^(MIT|ISC|Apache|BSD|Zlib|CC-BY)",
    "public-domain": "^(Unlicense|CC0|public-domain)",
}
