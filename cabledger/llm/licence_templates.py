"""Licence name patterns and grant clauses used to verify the classifier's predictions."""

NO_LICENCE = "none"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Every notice matches at least one of these keywords once lowercased.
CUE_KEYWORDS = (
    "licen",
    "under",
    "permission",
    "redistribut",
    "reserved",
    "waived",
    "proprietary",
    "domain",
    "commons",
    "apache",
    "bsd",
    "gpl",
    r"cc[\W_0]",
)

# A notice that matches no template must match this pattern.
GRANT_PATTERN = "(?i)licen[cs]|permission|redistribut"

_CC = "(?:cc|creative commons|creativecommons org licenses)"
_CC_BY = f"(?:{_CC} by|(?:{_CC} )?attribution)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?der\w*)"
_NAME_STOPWORDS = (
    "license|the|this|that|of|or|to|in|is|same|terms|following|above|original|applicable|full"
    "|separate|different|secondary|patent|copyright|contributor|attached|accompanying"
)
_NAME_WORD = f"(?!(?:{_NAME_STOPWORDS}) )[^ @]+"

# Name regexes per family, applied to normalised text (lowercase, single spaces, "licence" spelled
# "license"). Each match is replaced by "@<family>", so longer names must precede their substrings.
NAME_PATTERNS = (
    (
        "agpl",
        r"(?:gnu )?(?:affero (?:gnu )?(?:general public|gpl(?:v?\d)?)|agpl(?:v?\d)?)",
    ),
    (
        "lgpl",
        r"(?:gnu )?(?:(?:lesser|library) (?:gnu )?(?:general public|gpl)|lgpl(?:v?\d)?)",
    ),
    ("gpl", r"(?:gnu )?(?:(?:general|gnu) public(?= license)|gpl(?:v?\d)?)"),
    ("mpl", r"mozilla public|mpl(?:v?\d)?"),
    (
        "apache",
        r"apache(?= (?:software )?licens| v? ?\d| version| style)|(?<=under |license )apache",
    ),
    ("bsd", r"(?:(?:\d clause|new|revised|modified|simplified) )?0?bsd(?: \d clause)?"),
    ("cc-by-nc", f"(?:{_CC_BY}|{_CC}) (?:nc|non ?commercial)(?: {_SA}| {_ND})?"),
    ("cc-by-sa", f"{_CC_BY} {_SA}"),
    (UNKNOWN, f"{_CC_BY} {_ND}"),
    (
        "cc-by",
        rf"{_CC} (?:by|attribution)|attribution(?= \d \d (?:international|unported))",
    ),
    ("public-domain", f"(?:{_CC} )?cc0|{_CC} zero|unlicense|public domain"),
    # Require surrounding context, because "mit" is also a German word.
    (
        "mit",
        "(?:mit|expat)(?=(?: style| open source| x11| expat)? licens(?!ed under))"
        "|mit(?= (?:or |and )?(?:the )?@(?!cc))"
        "|(?<=under |under the |identifier |license |license is |either | or | and )mit",
    ),
    (
        UNKNOWN,
        "isc|epl|eupl|cddl|wtfpl|odbl|sspl|(?:gnu )?(?:g?fdl|free documentation(?= license))"
        "|(?:artistic|zlib|boost software|python software foundation|open font|open government"
        "|(?:eclipse|common|european union) public|common development and distribution)"
        "(?= license)|(?<= or | and )zlib",
    ),
    # Fallback: any other name in a position where only a licence name can appear.
    (
        UNKNOWN,
        "(?<=under the |under a |under an |terms of the |license or the |license and the )"
        f"(?:{_NAME_WORD} ){{0,4}}{_NAME_WORD}(?= license )|(?<=spdx license identifier )[^ @]+",
    ),
)

# Clauses from the licence texts that grant a licence without naming it.
GRANT_CLAUSES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    UNKNOWN: (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "Permission to use, copy, modify, and distribute this software and its documentation for "
        "any purpose and without fee is hereby granted",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a "
        "copy of the software and accompanying documentation covered by this license",
    ),
    "public-domain": ("has waived all copyright and related or neighboring rights",),
    PROPRIETARY: ("All rights reserved", "All rights are reserved"),
}
