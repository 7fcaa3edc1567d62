"""Reference text for licence notices, and synthetic labelled training paragraphs generated from it."""

import random
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"


class Licence(NamedTuple):
    """A licence's ``family``, the ``names`` it is cited by and ``passages`` from its standard text."""

    family: str
    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _gnu_licence(family: str, title: str) -> Licence:
    return Licence(
        family,
        (
            f"GNU {title}",
            f"GNU {title}, version 3",
            f"GNU {title}, version 2",
            f"GNU {family}",
            f"{family} license",
            f"{family}-2.0",
            f"{family}-3.0",
            f"{family}v2",
            f"{family}v3",
        ),
        (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
            "as published by the Free Software Foundation",
        ),
    )


def _creative_commons_licence(code: str, terms: str) -> Licence:
    names = (
        f"CC {code} 4.0",
        f"CC {code} 3.0",
        f"CC {code} license",
        f"Creative Commons {terms}",
    )
    return Licence(f"CC-{code}", names)


# Names of common licences and the passages that identify their standard notices.
LICENCES = (
    Licence(
        "MIT",
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    Licence(
        "Apache",
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
            "with the License",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    Licence(
        "BSD",
        ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    Licence(
        "ISC",
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
            "SPDX-License-Identifier: ISC",
        ),
    ),
    _gnu_licence("GPL", "General Public License"),
    _gnu_licence("LGPL", "Lesser General Public License"),
    _gnu_licence("AGPL", "Affero General Public License"),
    Licence(
        "MPL",
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    _creative_commons_licence("BY", "Attribution"),
    _creative_commons_licence("BY-SA", "Attribution-ShareAlike"),
    _creative_commons_licence("BY-ND", "Attribution-NoDerivatives"),
    _creative_commons_licence("BY-NC", "Attribution-NonCommercial"),
    _creative_commons_licence(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    )._replace(family="CC-BY-NC"),
    _creative_commons_licence(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    )._replace(family="CC-BY-NC"),
    Licence(
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "Dedicated to the public domain",
        ),
    ),
    Licence(
        "proprietary",
        passages=(
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without the prior written permission of the publisher",
        ),
    ),
)

# Synthetic training data: citation templates, plus unlisted licences and non-licence text as negative examples.
CITATIONS = (
    "Licensed under the {}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This project is distributed under the terms of the {}",
    "Content is available under {} unless otherwise noted",
    "Use of this source code is governed by the {} that can be found in the LICENSE file",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Published under a {}",
)
OTHER_LICENCES = (
    "Eclipse Public License, version 2.0",
    "Artistic License 2.0",
    "Boost Software License",
    "zlib license",
    "Open Font License",
    "Open Government Licence 3.0",
    "European Union Public Licence",
    "same license as the original",
    "Academic Free License, version 3.0",
    "Open Database License",
    "general terms of sale",
    "Example Commons 4.0",
)
PROSE = (
    "She studied at MIT and later renewed her driving license",
    "The Apache helicopter was shown to the general public",
    "The gnu is an antelope of the open plains",
    "All seats are reserved for members",
    "All human rights are universal",
    "The House of Commons praised the creative industries",
    "Version 2.0 of the software was released under pressure",
    "You need permission to copy the key, but the tour is free of charge",
    "The public can register a domain",
    "This program is part of a project that was published by a foundation",
    "See the documentation for the source code",
    "Use of the pool is subject to the following terms and conditions",
    "Nobody may fish here without a license",
    "Install Apache on BSD, or any other server, from the list above",
    "The file was written by a person at work",
    "Thanks to everyone who sent in reports and fixes",
    "Copyright 2019 Example Press",
    "Copyright (c) 2021 The Authors",
)


def generate_training_paragraphs(
    per_family: int = 160, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) pairs from citations and passages, augmented with filler text and word dropout."""
    rng = random.Random(seed)

    def drop_random_words(passage: str) -> str:
        words = passage.split()
        return " ".join(word for word in words if len(words) < 10 or rng.random() > 0.1)

    def add_context(notice: str) -> str:
        sentences = [notice, *rng.sample(PROSE, rng.choice((0, 0, 1, 2)))]
        return ". ".join(rng.sample(sentences, len(sentences)))

    for licence in (*LICENCES, *[Licence(UNKNOWN, OTHER_LICENCES, PROSE)] * 4):
        for text in rng.choices(licence.names + licence.passages, k=per_family):
            notice = (
                rng.choice(CITATIONS).format(text)
                if text in licence.names
                else drop_random_words(text)
            )
            yield add_context(notice), licence.family
