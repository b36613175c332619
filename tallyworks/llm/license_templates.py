"""Default text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a license. Licenses in the same ``family`` have near-identical text."""

    license: str
    family: str
    terms: str
    text: str


# (SPDX ID, family, terms category, names used in license notices)
_LICENSES = (
    ("MIT", "MIT", "permissive", ["the MIT License"]),
    ("ISC", "ISC", "permissive", ["the ISC License"]),
    (
        "Apache-2.0",
        "Apache",
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    ("BSD-2-Clause", "BSD", "permissive", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "BSD", "permissive", ["the BSD 3-Clause License"]),
    ("Unlicense", "Unlicense", "permissive", ["the Unlicense"]),
    ("MPL-2.0", "MPL", "copyleft", ["the Mozilla Public License 2.0"]),
    ("GPL-2.0", "GNU", "copyleft", ["the GNU General Public License, version 2"]),
    ("GPL-3.0", "GNU", "copyleft", ["the GNU General Public License, version 3"]),
    (
        "LGPL-3.0",
        "GNU",
        "copyleft",
        ["the GNU Lesser General Public License, version 3"],
    ),
    (
        "AGPL-3.0",
        "GNU",
        "copyleft",
        ["the GNU Affero General Public License, version 3"],
    ),
    ("CC0-1.0", "CC", "permissive", ["CC0 1.0"]),
    (
        "CC-BY-4.0",
        "CC",
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    ),
    (
        "CC-BY-SA-4.0",
        "CC",
        "copyleft",
        ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    ),
    (
        "CC-BY-NC-4.0",
        "CC",
        "restricted",
        ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0"],
    ),
    (
        "CC-BY-NC-SA-4.0",
        "CC",
        "restricted",
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        ],
    ),
    (
        "CC-BY-ND-4.0",
        "CC",
        "restricted",
        ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0"],
    ),
    ("All-Rights-Reserved", "None", "restricted", []),
)

_NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}")

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# Standard headers and grant clauses that the licenses ask users to reproduce.
_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "All-Rights-Reserved": "All rights reserved.",
}


def _build_template_texts(spdx_id: str, names: list[str]) -> list[str]:
    notices = [notice.format(name) for name in names for notice in _NOTICES]
    tags = [f"SPDX-License-Identifier: {spdx_id}"] if names else []
    return notices + tags + ([_CLAUSES[spdx_id]] if spdx_id in _CLAUSES else [])


STANDARD_TEMPLATES = tuple(
    LicenseTemplate(spdx_id, family, terms, text)
    for spdx_id, family, terms, names in _LICENSES
    for text in _build_template_texts(spdx_id, names)
)
