"""Sentence patterns for licence notices, and the rules that map them to licences.

Patterns match normalised sentences: lower case, "licence" spelled "license", and single spaces in
place of all punctuation except the dots in version numbers. Before punctuation is removed,
``REWRITES`` mask negated grants and convert some phrasings to a canonical form.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and the identifiers of the consecutive sentences that declare it.

    ``{v}`` in the name is a placeholder for the version captured from the first sentence, if any.
    """

    license: str
    sentences: str
    terms: str


# Licence categories, from least to most restrictive.
TERMS_BY_STRICTNESS = [
    "public-domain",
    "permissive",
    "unknown",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
]
# Identifier for a sentence that grants a licence other than the known ones.
UNRECOGNISED = "unrecognised"

# Prefilter: every known sentence contains one of these, so other sentences can skip regex matching.
LICENSE_KEYWORDS = [
    "licen",
    "under",
    "reserved",
    "permission",
    "redistribution",
    "warrant",
    "endorse",
    "advertising",
    "misrepresented",
    "domain",
    "subject",
    "gpl",
    "portions",
]

_GRANT_VERBS = r"licensed|released|distributed|available|published|provided|modify (?:it|this document)"
_NEGATION = r"(?:\b(?:no|not|never|none|nothing|neither|nor|cannot)|n['’]t)\b"
_CLAUSE_END = r"[,;:()]|\b(?:and|but)\s|\n\W*+(?:this|it|the|all)\b"
_FILLER_WORDS = (
    r"(?:\W++(?:longer|be|been|being|was|made|yet|now|however|(?!only)[a-z]+ly)\b)*+"
)
# Matches a negation directly before the grant verb, or earlier in the same clause as its auxiliary.
_NEGATED_GRANT = (
    rf"{_NEGATION}(?:(?:(?!{_CLAUSE_END}|{_NEGATION})[\s\S])*?\b(?:is|are|was|were|be|been)\b)?"
    rf"{_FILLER_WORDS}\W++(?:{_GRANT_VERBS}|subject|dedicated|placed|in the public domain)\b"
)
# (pattern, replacement) pairs, applied in order to a lower-case sentence with punctuation intact.
REWRITES = [
    ("licenc", "licens"),
    (_NEGATED_GRANT, " denied "),
    (r"(\d)\+", "$1 or later"),
    (r"((?:spdx-license-identifier|\A\W*+license):[^\n]*[a-z0-9])", "$1 license"),
    (
        r"version\s++(\d(?:\.\d)?(?: or (?:any )?later)?)\W++of\W++"
        r"(the(?:\W++(?!license)[a-z]++){1,5}+\W++license)",
        "$2 version $1",
    ),
]

_UNDER = rf"(?:(?:{_GRANT_VERBS})(?: to you)? under|licenses this file to you under)"
_GRANT = (
    rf"(?:{_UNDER}|spdx license identifier|^license)"
    r"(?: the terms of)?(?: either)?(?: [a-z0-9. ]{1,50}? (?:or|and))??(?: the| an?)? "
)
# Required after ambiguous licence names, which could also refer to, say, a university or its press.
_LICENSE_LOOKAHEAD = (
    r"(?= (?:licenses?|or|and|with|style|terms|see|version|https?)\b| ?(?:v ?)?\d|$)"
)
_VERSION = r"(?: license)?(?: ?(?:version |v ?)?(\d(?:\.\d)?))?"
_GNU_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)?" + _VERSION
)
_CC_BY = _GRANT + r"(?:cc by|creative commons (?:attribution|by))"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv[a-z]*)"
_CC_END = rf"(?!(?:{_NC}|{_SA}|{_ND})\b)" + _VERSION

# Maps each known sentence's identifier to its regex. The capture group, if any, is the version.
SENTENCE_PATTERNS = {
    "reserved": r"all rights reserved",
    "mit": _GRANT + r"(?:mit(?! 0\b)|expat)" + _LICENSE_LOOKAHEAD,
    "mit0": _GRANT + r"mit (?:0|no attribution)",
    "apache": _GRANT + r"apache(?: software)?" + _LICENSE_LOOKAHEAD + _VERSION,
    "gpl": _GRANT + r"(?:gnu )?(?:general public license|gpl)" + _GNU_VERSION,
    "lgpl": _GRANT
    + r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
    + _GNU_VERSION,
    "agpl": _GRANT + r"(?:gnu )?(?:affero general public license|agpl)" + _GNU_VERSION,
    "gfdl": _GRANT + r"(?:gnu )?(?:free documentation license|g?fdl)" + _GNU_VERSION,
    "later": r"(?:gpl|general public license).{0,100}? or (?:at your option )?(?:any )?later",
    "mpl": rf"(?:{_GRANT}|subject to (?:the terms of )?the )"
    rf"(?:mozilla public license|mpl{_LICENSE_LOOKAHEAD}){_VERSION}",
    "mpl_portions": r"portions created by [a-z0-9. ]{0,100}?are copyright",
    "epl": _GRANT + rf"(?:eclipse public license|epl{_LICENSE_LOOKAHEAD})" + _VERSION,
    "bsd2": _GRANT
    + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"
    + _LICENSE_LOOKAHEAD,
    "bsd3": _GRANT
    + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"
    + _LICENSE_LOOKAHEAD,
    "bsd4": _GRANT + r"(?:bsd 4 clause|4 clause bsd|original bsd)" + _LICENSE_LOOKAHEAD,
    "bsd": _GRANT + r"bsd(?! \d clause)" + _LICENSE_LOOKAHEAD,
    "isc": _GRANT + r"isc" + _LICENSE_LOOKAHEAD,
    "boost": _GRANT + r"boost software license",
    "unlicense": rf"(?:{_GRANT}unlicense|unencumbered software released into the public domain)",
    "cc0": _GRANT + r"(?:cc0|creative commons (?:zero|cc0))",
    "dedicated": r"(?:dedicated to|placed in|work is in) the public domain",
    "cc_by": _CC_BY + _CC_END,
    "cc_by_sa": _CC_BY + _SA + _CC_END,
    "cc_by_nd": _CC_BY + _ND + _CC_END,
    "cc_by_nc": _CC_BY + _NC + _CC_END,
    "cc_by_nc_sa": _CC_BY + _NC + _SA + _CC_END,
    "cc_by_nc_nd": _CC_BY + _NC + _ND + _CC_END,
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted provided that",
    "bsd_use": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorse": r"be used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "no_warranty": r"as is (?:basis )?(?:without|and any express or implied) warrant(?:y|ies)",
    UNRECOGNISED: rf"(?:spdx license identifier|{_UNDER}(?: the terms of)? the"
    r"(?: (?!(?:terms|same|this|that|license)\b)[a-z0-9.]+){1,6} license)",
}

# The first matching rule consumes a sentence, so longer sequences must precede their subsequences.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "bsd_use bsd_source bsd_binary bsd_advertising bsd_endorse",
        "permissive",
    ),
    LicenseRule(
        "BSD-3-Clause", "bsd_use bsd_source bsd_binary bsd_endorse", "permissive"
    ),
    LicenseRule("BSD-2-Clause", "bsd_use bsd_source bsd_binary", "permissive"),
    LicenseRule("MIT", "mit_permission mit_notice", "permissive"),
    LicenseRule("MIT-0", "mit_permission no_warranty", "permissive"),
    LicenseRule("Zlib", "zlib_permission zlib_origin", "permissive"),
    LicenseRule("ISC", "isc_permission", "permissive"),
    LicenseRule("GPL{v}-or-later", "gpl later", "copyleft"),
    LicenseRule("LGPL{v}-or-later", "lgpl later", "copyleft"),
    LicenseRule("AGPL{v}-or-later", "agpl later", "copyleft"),
    LicenseRule("GPL{v}", "gpl", "copyleft"),
    LicenseRule("LGPL{v}", "lgpl", "copyleft"),
    LicenseRule("AGPL{v}", "agpl", "copyleft"),
    LicenseRule("GFDL{v}", "gfdl", "copyleft"),
    LicenseRule("MPL-1.1", "mpl_portions reserved", "copyleft"),
    LicenseRule("MPL{v}", "mpl", "copyleft"),
    LicenseRule("EPL{v}", "epl", "copyleft"),
    LicenseRule("MIT", "mit", "permissive"),
    LicenseRule("MIT-0", "mit0", "permissive"),
    LicenseRule("Apache{v}", "apache", "permissive"),
    LicenseRule("BSD-2-Clause", "bsd2", "permissive"),
    LicenseRule("BSD-3-Clause", "bsd3", "permissive"),
    LicenseRule("BSD-4-Clause", "bsd4", "permissive"),
    LicenseRule("BSD", "bsd", "permissive"),
    LicenseRule("ISC", "isc", "permissive"),
    LicenseRule("BSL-1.0", "boost", "permissive"),
    LicenseRule("Unlicense", "unlicense", "public-domain"),
    LicenseRule("CC0-1.0", "cc0", "public-domain"),
    LicenseRule("Public-Domain", "dedicated", "public-domain"),
    LicenseRule("CC-BY{v}", "cc_by", "permissive"),
    LicenseRule("CC-BY-SA{v}", "cc_by_sa", "copyleft"),
    LicenseRule("CC-BY-ND{v}", "cc_by_nd", "no-derivatives"),
    LicenseRule("CC-BY-NC{v}", "cc_by_nc", "non-commercial"),
    LicenseRule("CC-BY-NC-SA{v}", "cc_by_nc_sa", "non-commercial"),
    LicenseRule("CC-BY-NC-ND{v}", "cc_by_nc_nd", "non-commercial"),
    LicenseRule("All-Rights-Reserved", "reserved", "reserved"),
    LicenseRule("Unknown", UNRECOGNISED, "unknown"),
]
