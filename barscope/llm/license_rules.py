"""Sentence patterns and matching rules for licence detection.

Patterns are regular expressions over normalised sentences: lower-case words and numbers separated
by single spaces, where "licence" becomes "license" and "2.0" becomes "2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "reserved",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class LicenseRule(NamedTuple):
    """Maps an ordered sequence of sentence IDs to a licence.

    ``sequence`` is a space-separated list of IDs, with optional ones suffixed by ``?``.
    """

    license: str
    category: str
    sequence: str


# Matches the grant phrase before a licence name, excluding negated forms.
GRANT_PATTERN = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)

# Distinctive phrases from standard licence texts.
STANDARD_SENTENCES = {
    "all_rights": r"all rights reserved|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy"
    r" of this software",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "dedication": r"(?<!not )(?:dedicated to|placed in(?:to)?|work is in) the public domain",
    "no_warranty": r"software is provided(?: by .{1,80}?)? as is",
}

# Prefilter: every pattern match contains one of these, so most sentences can skip regex matching.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "subject",
    "governed",
    "reserv",
    "réserv",
    "vorbehalten",
    "permission",
    "redistribution",
    "software",
    "domain",
)

# Rules consume the sentences they match, so the longer of two overlapping sequences comes first.
BSD_PREFIX = "all_rights? bsd_grant bsd_source bsd_binary"
STANDARD_RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{BSD_PREFIX} bsd_advertising bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{BSD_PREFIX} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", BSD_PREFIX),
    LicenseRule("MIT", "permissive", "all_rights? mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "all_rights? mit_grant no_warranty"),
    LicenseRule("MIT", "permissive", "all_rights? mit_grant"),
    LicenseRule("ISC", "permissive", "all_rights? isc_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
)

# Licence families that a single sentence can grant, as (category, name pattern, versions).
CC_BY_PATTERN = r"(?:creative commons|cc) (?:attribution|by)"
NC = r"(?:non ?commercial|nc)"
ND = r"(?:no ?deriv\w*|nd)"
SA = r"(?:share ?alike|sa)"
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
FAMILIES = {
    "AGPL": ("copyleft", r"(?:gnu )?(?:affero general public|agpl)", ("3.0",)),
    "Apache": ("permissive", r"apache(?: software)?", ("1.1", "2.0")),
    "BSD-2-Clause": ("permissive", r"bsd 2 clause|2 clause bsd|simplified bsd", ()),
    "BSD-3-Clause": ("permissive", r"bsd 3 clause|3 clause bsd|new bsd", ()),
    "CC-BY": ("permissive", rf"{CC_BY_PATTERN}(?! (?:{NC}|{ND}|{SA})\b)", CC_VERSIONS),
    "CC-BY-NC": (
        "non_commercial",
        rf"{CC_BY_PATTERN} {NC}(?! (?:{ND}|{SA})\b)",
        CC_VERSIONS,
    ),
    "CC-BY-NC-ND": ("non_commercial", f"{CC_BY_PATTERN} {NC} {ND}", CC_VERSIONS),
    "CC-BY-NC-SA": ("non_commercial", f"{CC_BY_PATTERN} {NC} {SA}", CC_VERSIONS),
    "CC-BY-ND": ("no_derivatives", f"{CC_BY_PATTERN} {ND}", CC_VERSIONS),
    "CC-BY-SA": ("copyleft", f"{CC_BY_PATTERN} {SA}", CC_VERSIONS),
    "CC0": ("public_domain", r"cc0|creative commons zero", ("1.0",)),
    "EPL": ("copyleft", r"eclipse public|epl", ("1.0", "2.0")),
    "GFDL": ("copyleft", r"gnu free documentation|gfdl", ("1.2", "1.3")),
    "GPL": ("copyleft", r"(?:gnu )?(?:general public(?= license)|gpl)", ("2.0", "3.0")),
    "ISC": ("permissive", r"isc", ()),
    "LGPL": (
        "copyleft",
        r"(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
        ("2.1", "3.0"),
    ),
    "MIT": ("permissive", r"mit", ()),
    "MPL": ("copyleft", r"mozilla public|mpl", ("1.1", "2.0")),
}

# Optional text between a licence name and its version number.
VERSION_PREFIX_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    r" ?(?:version |v ?)?"
)


def _build_grant_patterns() -> dict[str, tuple[str, str]]:
    """Map each versioned and unversioned licence name to its category and grant pattern."""
    grants = {}
    for family, (category, name_pattern, versions) in FAMILIES.items():
        base_pattern = f"{GRANT_PATTERN} (?:{name_pattern})"
        version_patterns = [_number_pattern(version) for version in versions]
        for version, version_pattern in zip(versions, version_patterns):
            grants[f"{family}-{version}"] = (
                category,
                f"{base_pattern}{VERSION_PREFIX_PATTERN}{version_pattern}",
            )
        no_version_lookahead = rf"(?!(?: software)?{VERSION_PREFIX_PATTERN}(?:{'|'.join(version_patterns)})\b)"
        grants[family] = (
            category,
            base_pattern + no_version_lookahead if versions else base_pattern,
        )
    return grants


def _number_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! \d\b))" if minor == "0" else f"{major} {minor}"


SENTENCES = STANDARD_SENTENCES | {
    f"under_{name}": pattern for name, (_, pattern) in _build_grant_patterns().items()
}
RULES = (
    *STANDARD_RULES,
    *(
        LicenseRule(name, category, f"under_{name}")
        for name, (category, _) in _build_grant_patterns().items()
    ),
    LicenseRule("All-Rights-Reserved", "reserved", "all_rights"),
)
