"""Text templates for common licenses and the one-line notices that refer to them."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies ``license`` when at least ``min_coverage`` of its words match in order."""

    license: str
    text: str
    min_coverage: float = 0.6


# Notice prefixes, and the license names used in notices, keyed by SPDX identifier.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
}

# Inserting any of these words into a notice that lacks it negates the notice or changes the license it refers to.
QUALIFIERS = frozenset(
    "not no non affero lesser library nc nd sa noncommercial noderivatives noderivs sharealike alike".split()
)

# License grant paragraphs and standard file headers, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

# Notices for different licenses can differ by a single word, so they require full coverage.
COMMON_TEMPLATES = (
    *(
        Template(spdx, f"{prefix} {name}", 1.0)
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}", 1.0)
        for spdx in _LICENSE_NAMES
    ),
    Template("All-Rights-Reserved", "All rights reserved", 1.0),
    Template("AGPL-3.0", _GNU.format("Affero General", 3)),
    Template("Apache-2.0", _APACHE),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("GPL-2.0", _GNU.format("General", 2)),
    Template("GPL-3.0", _GNU.format("General", 3)),
    Template("ISC", _ISC),
    Template("LGPL-3.0", _GNU.format("Lesser General", 3)),
    Template("MIT", _MIT),
    Template("MPL-2.0", _MPL),
    Template("Unlicense", _UNLICENSE),
)
