"""Notice templates for common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class NoticeTemplate(NamedTuple):
    """A license notice template.

    Words in square brackets distinguish it from similar templates and are all required to match.
    """

    license: str
    category: str
    wording: str


_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# Creative Commons terms as (abbreviation, full name, category), followed by the license versions.
_CC_TERMS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-ND", "Attribution-NoDerivs", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs", "restricted"),
)
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Each license's identifier, category and the names used for it in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", ["the [MIT] License"]),
    ("ISC", "permissive", ["the [ISC] License"]),
    ("BSD-2-Clause", "permissive", ["the [BSD 2-Clause] License"]),
    ("BSD-3-Clause", "permissive", ["the [BSD 3-Clause] License"]),
    ("Apache-2.0", "permissive", ["the [Apache] License, Version [2].0"]),
    ("MPL-2.0", "copyleft", ["the [Mozilla] Public License, version [2].0"]),
    (
        "GPL-2.0",
        "copyleft",
        ["the [GNU General] Public License, version [2]", "the [GPLv2]"],
    ),
    (
        "GPL-3.0",
        "copyleft",
        ["the [GNU General] Public License, version [3]", "the [GPLv3]"],
    ),
    (
        "LGPL-2.1",
        "copyleft",
        ["the [GNU Lesser] General Public License, version [2.1]", "the [LGPLv2.1]"],
    ),
    (
        "LGPL-3.0",
        "copyleft",
        ["the [GNU Lesser] General Public License, version [3]", "the [LGPLv3]"],
    ),
    (
        "AGPL-3.0",
        "copyleft",
        ["the [GNU Affero] General Public License, version [3]", "the [AGPLv3]"],
    ),
    ("CC0-1.0", "public_domain", ["[CC0] 1.0"]),
    *[
        (
            f"CC-{abbreviation}-{version}",
            category,
            [
                f"[CC {abbreviation} {version}]",
                f"Creative [Commons {full_name} {version}]",
            ],
        )
        for abbreviation, full_name, category in _CC_TERMS
        for version in _CC_VERSIONS
    ],
)

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
    terms of the [GNU {}General] Public License as published by the Free Software Foundation,
    either version [{}] of the License, or (at your option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Grant clauses taken from the license texts and their standard headers.
_GRANT_NOTICES = (
    NoticeTemplate(
        "MIT",
        "permissive",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    NoticeTemplate(
        "ISC",
        "permissive",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    NoticeTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    NoticeTemplate(
        "BSD-3-Clause",
        "permissive",
        f"""{_BSD_GRANT} Neither the name of the copyright holder nor the names of its
        contributors may be used to [endorse or promote] products derived from this software
        without specific prior written permission.""",
    ),
    NoticeTemplate(
        "MPL-2.0",
        "copyleft",
        """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0.
        If a copy of the MPL was not distributed with this file, You can obtain one""",
    ),
    NoticeTemplate("GPL-2.0", "copyleft", _GNU_GRANT.format("", "2")),
    NoticeTemplate("GPL-3.0", "copyleft", _GNU_GRANT.format("", "3")),
    NoticeTemplate("LGPL-2.1", "copyleft", _GNU_GRANT.format("Lesser ", "2.1")),
    NoticeTemplate("LGPL-3.0", "copyleft", _GNU_GRANT.format("Lesser ", "3")),
    NoticeTemplate("AGPL-3.0", "copyleft", _GNU_GRANT.format("Affero ", "3")),
    NoticeTemplate(
        "Unlicense",
        "public_domain",
        "This is free and [unencumbered] software released into the public domain.",
    ),
    NoticeTemplate("All-Rights-Reserved", "proprietary", "[All rights reserved]."),
)

_SHORT_NOTICES = [
    NoticeTemplate(identifier, category, f"{prefix} {name}.")
    for identifier, category, names in _LICENSE_NAMES
    for name in names
    for prefix in _NOTICE_PREFIXES
]
_SPDX_TAGS = [
    NoticeTemplate(identifier, category, f"[SPDX-License-Identifier: {identifier}]")
    for identifier, category, _ in (*_GRANT_NOTICES, *_LICENSE_NAMES)
    if category != "proprietary"
]

NOTICES = tuple(dict.fromkeys([*_GRANT_NOTICES, *_SHORT_NOTICES, *_SPDX_TAGS]))
