"""Training and calibration data for the licence classifier.

The sentences are synthetic or taken from standard headers, with ``{}`` as a placeholder for the
licence name. The ``licence_texts`` directory holds full, unmodified public licences grouped by
family. They are example data only, and none of them is the licence of this library.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from importlib import resources

from cabledger.llm.licence_templates import (
    NO_LICENCE,
    PROPRIETARY,
    UNKNOWN,
    GRANT_CLAUSES,
)

# Common names for each family. The last UNKNOWN names are fictitious and represent unseen licences.
LICENCE_NAMES = {
    "mit": ("MIT License", "MIT", "MIT-style license"),
    "apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-3-Clause", "BSD-style license"),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GPL-2.0",
    ),
    "lgpl": ("GNU Lesser General Public License", "LGPL", "LGPL-2.1-or-later"),
    "agpl": ("GNU Affero General Public License", "AGPLv3", "AGPL-3.0-only"),
    "mpl": ("Mozilla Public License", "MPL 2.0 license", "MPL-2.0"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC-BY",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0",
        "CC BY-NC",
    ),
    "public-domain": ("CC0 1.0 Universal", "CC0 license", "Unlicense"),
    UNKNOWN: (
        "Eclipse Public License 2.0",
        "CC BY-ND 4.0",
        "Quux License",
        "Wibble Open License",
    ),
}

# Sentences that declare the named licence.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Released under {}.",
    "Published under a {}.",
    "Provided under the {}.",
    "Available under the {}.",
    "Distributed under the terms of the {}.",
    "License: {}",
    "Licence - {}",
    '"license": "{}",',
    "@license {}",
    "SPDX-License-Identifier: {}",
    "/* SPDX-License-Identifier: {} */",
    "# SPDX-License-Identifier: {} WITH Classpath-exception-2.0",
    "{} Copyright (c) 2021 Jane Roe",
    "The {0} ({0})",
    "{}\nCopyright 2009-2015 The Authors",
    "Copyright 2019 Acme, {}",
    "(c) Jane Roe | {}",
    "Image by Jane Roe, {}",
    "Photo: John Doe / {}",
    "This work is licensed under a {}.",
    "This project is licensed under the {} - see the LICENSE file for details.",
    "This file is distributed under the {}; see the file COPYING.",
    "This software is made available under the terms and conditions of the {}.",
    "This code is covered by the {}.",
    "Covered by the {}.",
    "Covered by version 2 of the {} or any later one.",
    "Licensed under version 3 of the {}.",
    "This package is {} licensed.",
    "This repository uses the {}.",
    "The license of this project is {}.",
    "The text is available under the {}; additional terms may apply.",
    "The source code is open source under the {}.",
    "The contents of this file are subject to the {}; you may not use this file otherwise.",
    "All content on this site is shared under {}, unless otherwise noted.",
    "Except where otherwise noted, the data are offered under a {}.",
    "I release this program under the {}.",
    "We license our documentation to you under the {}.",
    "You may use, copy and modify this library under the {}.",
    "Feel free to reuse it under the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of the {}.",
    "This is an open access article distributed under the terms of the {}, which permits "
    "unrestricted use, distribution, and reproduction in any medium, provided the original work is "
    "properly cited.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version.",
    'Licensed under the {} (the "License"); you may not use this file except in compliance with '
    "the License.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the "
    "{} or any later version.",
)

# Sentences that declare two licences.
DUAL_LICENCE_TEMPLATES = (
    "Licensed under the {} and the {}.",
    "Dual-licensed under {} or {}, at your option.",
    "You may use this work under the terms of either the {} or the {}.",
    "The code is released under the {}, and the text under {}.",
    "SPDX-License-Identifier: {} OR {}",
    "This tool is dual licensed under the {} https://example.org/licenses/one and the {}.",
    "The {} http://www.example.org/licenses/LICENSE-1.0 or the {} http://example.org/licenses",
)

# Notices specific to one family.
NOTICES = {
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "We dedicate our rights in the pictures to the public domain.",
        "Its maker has given it to the public domain.",
        "Released to the public domain.",
        "This file is in the public domain.",
        "This work is in the public domain.",
        "I hereby place this code in the public domain.",
        "Placed in the public domain by its author.",
        "Public domain.",
    ),
    UNKNOWN: (
        "Permission is granted to copy and share this text for any purpose.",
        "Licensed under a custom agreement with the author.",
        "Quux Public License, Version 1.1",
        "The Wibble Software License, Version 2.0",
    ),
    PROPRIETARY: (
        "Copyright (c) 2020 Acme Corporation, All Rights Reserved.",
        "All rights reserved by the author and the publisher.",
    ),
}

# Sentences that mention a licence without declaring it. The last few are cross-references between licences.
MENTION_TEMPLATES = (
    "We run {} on the server.",
    "They upgraded to {} last week.",
    "Install {} and restart the machine.",
    "The {} is a popular choice among developers.",
    "The {} was written by lawyers.",
    "The {} was published in 2007 after a long debate.",
    "The {} first appeared in 1991.",
    "{} was released in 2004.",
    "Our company still uses {} for its web servers.",
    "The {} requires that changes be documented.",
    "The {} allows commercial use.",
    "{} has been criticised for its length.",
    "{} is not compatible with every other license.",
    "What is the {}?",
    "What does the {} say about patents?",
    "Should I choose the {} for my project?",
    "Can I sell software that is licensed under the {}?",
    "If a library is released under the {}, you must keep its notice.",
    "Many projects are released under the {}, according to a survey.",
    "She gave a talk about the history of the {}.",
    "The article compares the {} with other licenses.",
    "The difference between the {} and the others is small.",
    "Unlike the {}, ours is short.",
    "He read the {} twice and did not understand it.",
    "The court ruled that the {} is enforceable.",
    "The company was sued for violating the {}.",
    "Our lawyers discussed the {} at the meeting.",
    "Some people prefer the {}.",
    "Examples include the {} and many more.",
    "This work is not licensed under the {}.",
    "It is no longer available under the {}.",
    "An older version was previously distributed under the {}.",
    "Other rules hold for derivative works that incorporate material previously under the {}.",
    "We considered the {} but decided against it.",
    "A guide to understanding the {}",
    "That doesn't mean that we're distributing it under the {}.",
    "It is possible to combine it with other software that is released under the {}.",
    "Remote Network Interaction; Use with the {}.",
    "The {} permits making a modified version and letting the public access it on a server.",
    "This Corresponding Source shall include the Corresponding Source for any work covered by "
    "version 3 of the {} that is incorporated pursuant to the following paragraph.",
    "The terms of this License will continue to apply to the part which is the covered work, but "
    "the work with which it is combined will remain governed by version 3 of the {}.",
    "The text of the Creative Commons public licenses is dedicated to the public domain under the "
    "{} Public Domain Dedication.",
)

# Text that shares vocabulary with licence notices but grants no licence.
HARD_NEGATIVES = (
    "The driver lost a licence for speeding.",
    "Her driver's license expired in 2019.",
    "You need a license to fish in this lake, and permission from the owner.",
    "Only licensed cabs may wait under the bridge.",
    "The pub is licensed under the Licensing Act 2003.",
    "The bar operates under a liquor license.",
    "The car was built under license in Spain.",
    "The prisoner was released under the new law.",
    "The album was released under the name of the band.",
    "The papers were made available under the Freedom of Information Act.",
    "Food was distributed under the terms of the treaty.",
    "The damage is covered by the insurance under the contract.",
    "The film takes some artistic license with the facts.",
    "License plate: 123 ABC",
    "License number 4711",
    "License",
    "See the LICENSE file for details.",
    "Permission was granted to build a new school.",
    "No part of it may be reproduced without prior written permission.",
    "Two students from MIT released version 2.0 of the program under a pseudonym.",
    "An Apache helicopter flew over the commons.",
    "The table by the window is reserved, and all of us have rights.",
    "All seats are reserved.",
    'The phrase "all rights reserved" has no legal effect today.',
    "The novel entered the public domain long ago.",
    "Such tunes have been in the public domain for centuries.",
    "The minister said that the information was already in the public domain.",
    "Old books fall into the public domain when their copyright expires.",
    "The redistribution of wealth is under debate.",
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "The server runs BSD.",
)

# Context that can precede or follow a sentence with no full stop in between.
CONTEXT_SNIPPETS = (
    "import os from pathlib import Path def main(): return 0 if path is not None else 1",
    "#include <stdio.h> int main(void) { for (int i = 0; i < n; i++) use(i); }",
    "Home | About us | Contact | Terms of use | Privacy | What is new",
    "It was the first of many days on which they had to be at the river by noon",
    "A small tool that we wrote for this work, and you can run it with or without a server",
    "Some of them are as old as the town, but he has not been there, and she was in an old house",
    "Table of contents 1 Introduction 2 Install 3 Examples 4 History 5 Other projects",
)

# Vocabulary for generating additional random context.
COMMON_WORDS = (
    "the of and to in is it that was for with as on by at are be this a an or from has have had "
    "been he she they we you but which their there when will all one 1"
).split()

# Templates held out from training and used to calibrate the classifier's probabilities.
CALIBRATION_NOTICE_TEMPLATES = (
    "Everything in this folder comes under the {}.",
    "The author has put these notes under the {}.",
    "This dataset may be redistributed under the {}.",
    "Licensing: {}",
    "Drawing by A. Nobody ({})",
    "Our slides are published under the terms of the {}, so please credit us.",
)
CALIBRATION_MENTION_TEMPLATES = (
    "A student asked why the {} exists.",
    "The {} turned thirty this year.",
    "Nobody on the team had heard of the {} before.",
    "Is the {} right for a small business?",
    "The lecture covered the {} in some detail.",
    "Their old product was never released under the {}.",
)
# Licence families absent from the training data, so that "unknown" is calibrated on unseen names.
UNSEEN_FAMILIES = (
    "European Union Public Licence",
    "Open Database License",
    "Boost Software License 1.0",
    "Microsoft Reciprocal License",
)

_FAMILY_NAME_PAIRS = [
    (family, name) for family, names in LICENCE_NAMES.items() for name in names
]
_NAMES_PER_MENTION = 12
_PAIRS_PER_DUAL_TEMPLATE = 24
_COPIES = 6


def _fill_templates(
    notice_templates: Sequence[str],
    mention_templates: Sequence[str],
    rng: random.Random,
) -> Iterator[tuple[str, str]]:
    for template in notice_templates:
        yield from (
            (family, template.format(name)) for family, name in _FAMILY_NAME_PAIRS
        )
    for mention_template in mention_templates:
        sampled_pairs = rng.sample(_FAMILY_NAME_PAIRS, _NAMES_PER_MENTION)
        yield from (
            (NO_LICENCE, mention_template.format(name)) for _, name in sampled_pairs
        )


def _generate_noise_text(rng: random.Random) -> str:
    """Mix common words with out-of-vocabulary tokens to simulate foreign or noisy text."""
    common_word_weight = rng.random()
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if 2 * rng.random() < common_word_weight
            else f"w{rng.getrandbits(24):x}"
        )
        for _ in range(rng.randint(3, 35))
    )


def _augment_with_context(
    examples: Sequence[tuple[str, str]], rng: random.Random
) -> Iterator[tuple[str, str]]:
    for family, text in examples:
        contexts = [
            "",
            rng.choice(CONTEXT_SNIPPETS),
            _generate_noise_text(rng),
            _generate_noise_text(rng),
        ]
        prefix, suffix = rng.sample(contexts, 2)
        yield family, text
        yield family, f"{prefix} {text} {suffix}"


def _generate_bare_name_examples(rng: random.Random) -> Iterator[tuple[str, str]]:
    """Yield short licence names embedded in noise text.

    These are labelled ``NO_LICENCE``, except for CC names, which are treated as image credits.
    """
    for family, name in _FAMILY_NAME_PAIRS * 2 * _COPIES:
        prefix, suffix = rng.sample(
            ["", _generate_noise_text(rng), _generate_noise_text(rng)], 2
        )
        short_name = "" if "license" in name.lower() else name
        yield (
            family if short_name.startswith("CC") else NO_LICENCE
        ), f"{prefix} {short_name} {suffix}"


def build_training_examples() -> list[tuple[str, str]]:
    """Return (label, text) training pairs. A dual-licence notice is included under both labels."""
    rng = random.Random(0)
    examples = list(_fill_templates(NOTICE_TEMPLATES, MENTION_TEMPLATES, rng))
    for template in DUAL_LICENCE_TEMPLATES * _PAIRS_PER_DUAL_TEMPLATE:
        families, names = zip(*rng.sample(_FAMILY_NAME_PAIRS, 2))
        examples += [(family, template.format(*names)) for family in families]
    for source in (GRANT_CLAUSES, NOTICES, {NO_LICENCE: HARD_NEGATIVES}):
        examples += [
            (family, text) for family, texts in source.items() for text in texts
        ] * _COPIES
    titles = [
        (family, name)
        for family, name in _FAMILY_NAME_PAIRS
        if family != UNKNOWN and name != "MIT"
    ]
    return [
        *_augment_with_context(examples, rng),
        *titles * _COPIES,
        *_generate_bare_name_examples(rng),
    ]


def build_calibration_examples() -> list[tuple[str, str]]:
    rng = random.Random(1)
    examples = list(
        _fill_templates(
            CALIBRATION_NOTICE_TEMPLATES, CALIBRATION_MENTION_TEMPLATES * 3, rng
        )
    )
    for family, templates in (
        (UNKNOWN, CALIBRATION_NOTICE_TEMPLATES),
        (NO_LICENCE, CALIBRATION_MENTION_TEMPLATES),
    ):
        examples += [
            (family, template.format(name))
            for template in templates
            for name in UNSEEN_FAMILIES
        ]
    return list(_augment_with_context(examples, rng))


def load_licence_texts() -> list[tuple[str, str]]:
    """Return a (family, text) pair for each bundled licence."""
    return sorted(
        (family_dir.name, file.read_text(encoding="utf-8"))
        for family_dir in resources.files(__package__)
        .joinpath("licence_texts")
        .iterdir()
        for file in family_dir.iterdir()
    )
