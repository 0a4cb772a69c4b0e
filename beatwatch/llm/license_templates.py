"""Templates for detecting common licences: short notices, standard file headers and full texts."""

from __future__ import annotations

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"

# Ordered from least to most restrictive.
CATEGORIES = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY)


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


_CREATIVE_COMMONS = "a Creative Commons {} 4.0 International License"

# Maps each SPDX identifier to its category and the names used for it in notices.
_LICENSES = {
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": (PUBLIC_DOMAIN, "the Unlicense"),
    "MIT": (PERMISSIVE, "the MIT License"),
    "ISC": (PERMISSIVE, "the ISC License"),
    "BSD-2-Clause": (PERMISSIVE, "the BSD 2-Clause License"),
    "BSD-3-Clause": (PERMISSIVE, "the BSD 3-Clause License"),
    "Apache-2.0": (
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "CC-BY-4.0": (PERMISSIVE, "CC BY 4.0", _CREATIVE_COMMONS.format("Attribution")),
    "MPL-2.0": (COPYLEFT, "the Mozilla Public License, version 2.0"),
    "LGPL-2.1": (COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": (COPYLEFT, "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": (COPYLEFT, "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": (COPYLEFT, "the GNU General Public License, version 3", "the GPLv3"),
    "AGPL-3.0": (COPYLEFT, "the GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        "CC BY-SA 4.0",
        _CREATIVE_COMMONS.format("Attribution-ShareAlike"),
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        "CC BY-ND 4.0",
        _CREATIVE_COMMONS.format("Attribution-NoDerivatives"),
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        "CC BY-NC 4.0",
        _CREATIVE_COMMONS.format("Attribution-NonCommercial"),
    ),
    "CC-BY-NC-SA-4.0": (RESTRICTED, "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": (RESTRICTED, "CC BY-NC-ND 4.0"),
    "All-Rights-Reserved": (PROPRIETARY,),
}

# Opening phrases of one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
)

# Standard headers and texts, as published by the licence stewards.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_LICENSE_TEXTS = {
    "Unlicense": _UNLICENSE_GRANT,
    "MIT": _MIT_TEXT,
    "ISC": _ISC_GRANT,
    "BSD-2-Clause": _BSD_TWO_CLAUSES,
    "BSD-3-Clause": f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}",
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "LGPL-2.1": _GNU_HEADER.format(name="Lesser General Public", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General Public", version="3"),
    "GPL-2.0": _GNU_HEADER.format(name="General Public", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="General Public", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General Public", version="3"),
    "All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = tuple(
    LicenseTemplate(identifier, category, text)
    for identifier, (category, *names) in _LICENSES.items()
    for text in (
        *(f"{prefix} {name}." for name in names for prefix in _NOTICE_PREFIXES),
        f"SPDX-License-Identifier: {identifier}",
        _LICENSE_TEXTS.get(identifier),
    )
    if text
)
