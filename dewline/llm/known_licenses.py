"""Default license texts and notices for license detection, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Published text of short licenses and standard headers, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-3.0-or-later": _GPL_HEADER,
    "MPL-2.0": _MPL_HEADER,
}


class LongLicense(NamedTuple):
    """A license identified by the canonical digest of its published text between two delimiters."""

    identifier: str
    category: str
    first_words: str
    last_words: str
    digest: str


_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Appendices on how to apply a license are excluded, because projects fill them in or remove them.
LONG_LICENSES = (
    LongLicense(
        "Apache-2.0",
        "permissive",
        "Apache License Version 2.0, January 2004",
        "accepting any such warranty or additional liability",
        "5ed951be446c9f8f4f4a9655385b02a6abc44bb73335406edd2fa8953ebf084e",
    ),
    LongLicense(
        "Artistic-1.0-Perl",
        "copyleft",
        "Artistic License Preamble",
        "FITNESS FOR A PARTICULAR PURPOSE",
        "faab14ec4b52e0290370115695dac529ed2dffc0c81f3a4d277546d11e55dd52",
    ),
    LongLicense(
        "CC0-1.0",
        "public domain",
        "Statement of Purpose The laws of most jurisdictions",
        "this CC0 or use of the Work",
        "1eb938dfabcf882b752db2145c94b8e365c6523b66d4d1a8ff7681b35e81d08a",
    ),
    LongLicense(
        "GFDL-1.2-only",
        "copyleft",
        "PREAMBLE The purpose of this License is to make a manual",
        "ever published (not as a draft) by the Free Software Foundation",
        "563ea5721211d5d7e8042db24301da47cc20bf229802463902535936595b3086",
    ),
    LongLicense(
        "GFDL-1.3-only",
        "copyleft",
        "PREAMBLE The purpose of this License is to make a manual",
        "provided the MMC is eligible for relicensing",
        "d95dff58406053775501c09aed0e7a4c1f5dce252139fe7f5d3a4f204f02ba4a",
    ),
    LongLicense(
        "GPL-2.0-only",
        "copyleft",
        "Preamble The licenses for most software are designed",
        _END_OF_TERMS,
        "f496588f87fdbb79cf3d85d9ae9a0127ffa02b78abb9ffe04b76c581c801cef7",
    ),
    LongLicense(
        "GPL-3.0-only",
        "copyleft",
        "Preamble The GNU General Public License is a free",
        _END_OF_TERMS,
        "f58b8feceaeddb7513087a1c1597d6a38e0824ce1c4269458d3c9909456c34ce",
    ),
    LongLicense(
        "LGPL-2.0-only",
        "copyleft",
        "Preamble The licenses for most software are designed",
        _END_OF_TERMS,
        "d09dad5e7424c54745bb60250492d75c56afa36b9da010d47f7576b3c08884d5",
    ),
    LongLicense(
        "LGPL-2.1-only",
        "copyleft",
        "Preamble The licenses for most software are designed",
        _END_OF_TERMS,
        "3b9b2fbe62e4250f347ea4f11f0ac8803c90ceabc845aa0cd08985418e644d27",
    ),
    LongLicense(
        "LGPL-3.0-only",
        "copyleft",
        "This version of the GNU Lesser General Public License",
        "choose that version for the Library",
        "57a1c7da1e2a273c2e73a8ea1e650532178599e3d0a3c09b0913c9355c6ec091",
    ),
    LongLicense(
        "MPL-1.1",
        "copyleft",
        "MOZILLA PUBLIC LICENSE Version 1.1",
        "Initial Developer in the file described in Exhibit A",
        "8fac53dba86e0417d52d72be33c9f122025ecb36d4c2f2d165fb731ec254ea39",
    ),
    LongLicense(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License Version 2.0",
        "Exhibit B of this License must be attached",
        "1a5fa0d01420cc16ae33c355a5813b059ee0e2b1fe2b2209d58786beecb07a13",
    ),
)

# Each entry is (SPDX identifier, category, names used in license notices, version).
_LICENSES = (
    ("MIT", "permissive", ("MIT",), ""),
    ("ISC", "permissive", ("ISC",), ""),
    ("0BSD", "permissive", ("BSD Zero Clause",), ""),
    ("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD"), ""),
    ("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD"), ""),
    ("Apache-2.0", "permissive", ("Apache",), "2.0"),
    ("MPL-2.0", "copyleft", ("Mozilla Public", "MPL"), "2.0"),
    ("GPL-2.0-only", "copyleft", ("GNU General Public", "GNU GPL", "GPL"), "2.0"),
    ("GPL-3.0-only", "copyleft", ("GNU General Public", "GNU GPL", "GPL"), "3.0"),
    (
        "GPL-3.0-or-later",
        "copyleft",
        ("GNU General Public", "GNU GPL", "GPL"),
        "3.0 or later",
    ),
    ("LGPL-3.0-only", "copyleft", ("GNU Lesser General Public", "LGPL"), "3.0"),
    ("AGPL-3.0-only", "copyleft", ("GNU Affero General Public", "AGPL"), "3.0"),
    ("CC0-1.0", "public domain", ("CC0", "Creative Commons Zero"), "1.0"),
    ("CC-BY-4.0", "permissive", ("CC BY", "Creative Commons Attribution"), "4.0"),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
        "4.0",
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
        "4.0",
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
        "4.0",
    ),
)
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_DELIMITING_WORDS = 6


def known_licenses() -> Iterator[tuple[str, str, str | None, str | None]]:
    """Yield the identifier, category, and either the text or digest of each license variant."""
    yield "LicenseRef-all-rights-reserved", "restricted", "All rights reserved.", None
    yield from (
        (entry.identifier, entry.category, None, entry.digest)
        for entry in LONG_LICENSES
    )
    for identifier, category, names, version in _LICENSES:
        titles = _title_variants(identifier, names, version)
        variants = [" ".join(parts) for parts in product(_SUBJECTS, _VERBS, titles)]
        variants.append(f"SPDX-License-Identifier: {identifier}")
        if identifier in TEXTS:
            headings = ["", *titles, f"{identifier} License ({identifier})"]
            variants += [f"{heading}\n\n{TEXTS[identifier]}" for heading in headings]
        yield from ((identifier, category, variant, None) for variant in variants)


def license_delimiters() -> Iterator[tuple[str, str]]:
    """Yield the start and end phrases used to locate each known license within a longer text."""
    yield from ((entry.first_words, entry.last_words) for entry in LONG_LICENSES)
    for words in map(str.split, TEXTS.values()):
        yield " ".join(words[:_DELIMITING_WORDS]), " ".join(words[-_DELIMITING_WORDS:])


def _title_variants(identifier: str, names: tuple[str, ...], version: str) -> list[str]:
    titles = {identifier, f"{identifier} License"}
    for name, number in product(names, {version, version.replace(".0", "")}):
        for label in (number, f"v{number}", f"Version {number}") if number else ("",):
            titles |= {
                f"{name} {label}",
                f"{name} {label} License",
                f"{name} License {label}",
            }
        if identifier.startswith("CC-"):
            titles.add(f"{name} {number} International License")
    return sorted(titles)
