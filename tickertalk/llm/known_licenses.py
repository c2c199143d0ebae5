"""A catalog of license texts and notices, keyed by SPDX identifier. Long texts are stored in `license_texts`."""

from collections.abc import Iterator
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

# The published text of short licenses and the standard headers of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Text after this marker only explains how to apply the license, and is often omitted or filled in.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_FAMILIES = {
    "Apache": "permissive",
    "Artistic": "other",
    "BSD": "permissive",
    "CC0": "permissive",
}
_GNU_VERSIONS = {
    ("GPL", "GNU General Public License"): ("1", "2", "3"),
    ("LGPL", "GNU Library General Public License"): ("2",),
    ("LGPL", "GNU Lesser General Public License"): ("2.1", "3"),
    ("AGPL", "GNU Affero General Public License"): ("3",),
    ("GFDL", "GNU Free Documentation License"): ("1.2", "1.3"),
}
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield `(license, category, text)` rows for full licenses, headers and one-line notices generated from names."""
    for title in ("", "MIT License", "The MIT License", "The MIT License (MIT)"):
        yield "MIT", "permissive", title + _MIT
    for spdx_id, title, text in (
        ("ISC", "ISC License", _ISC.format(condition=_ISC_CONDITION)),
        ("0BSD", "Zero-Clause BSD", _ISC.format(condition="")),
        ("BSD-2-Clause", "BSD 2-Clause License", _BSD.format(third_clause="")),
        (
            "BSD-3-Clause",
            "BSD 3-Clause License",
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ),
    ):
        yield from ((spdx_id, "permissive", heading + text) for heading in ("", title))
    for entry in sorted(
        files(__package__).joinpath("license_texts").iterdir(), key=str
    ):
        spdx_id, text = entry.name.removesuffix(".txt"), entry.read_text(
            encoding="utf-8"
        )
        category = _FAMILIES.get(spdx_id.partition("-")[0], "copyleft")
        for variant in dict.fromkeys(
            [text, "".join(text.partition(_END_OF_TERMS)[:2])]
        ):
            yield spdx_id, category, variant
    yield "Apache-2.0", "permissive", _APACHE_HEADER
    yield "MPL-2.0", "copyleft", _MPL_HEADER
    yield ALL_RIGHTS_RESERVED, "reserved", "All rights reserved."
    for (family, name), versions in _GNU_VERSIONS.items():
        for version in versions:
            for work in ("program", "library"):
                header = _GNU_HEADER.format(work=work, name=name, version=version)
                yield f"{family}-{float(version)}-or-later", "copyleft", header

    for spdx_id, category, names in _iter_license_names():
        for tag in (spdx_id, *(name for name in names if " " not in name)):
            yield spdx_id, category, f"SPDX-License-Identifier: {tag}"
        for subject in ("", "This work is", "This project is"):
            for verb in ("licensed", "released", "distributed"):
                yield from (
                    (spdx_id, category, f"{subject} {verb} under {name}")
                    for name in (spdx_id, *names)
                )


def _iter_license_names() -> Iterator[tuple[str, str, list[str]]]:
    for spdx_id in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause"):
        yield spdx_id, "permissive", [f"the {spdx_id} License"]
    yield "Apache-2.0", "permissive", [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ]
    yield "CC0-1.0", "permissive", ["CC0", "CC0 1.0 Universal"]
    for version in ("1.1", "2.0"):
        yield f"MPL-{version}", "copyleft", [f"the Mozilla Public License {version}"]
    for (family, name), versions in _GNU_VERSIONS.items():
        for version in versions:
            tag, names = f"{family}-{float(version)}", [
                f"the {name}, version {version}",
                f"the {family}v{version}",
            ]
            yield f"{tag}-only", "copyleft", [tag, *names]
            yield f"{tag}-or-later", "copyleft", [
                f"{tag}+",
                f"{names[1]}+",
                *(f"{alias} or later" for alias in names),
            ]
    for terms in _COMMONS_LICENSES:
        name = "Creative Commons " + "-".join(
            _COMMONS_TERMS[term] for term in terms.split("-")
        )
        category = (
            "restricted"
            if "-N" in terms
            else "copyleft" if "SA" in terms else "permissive"
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{terms}-{version}", category, [
                f"a {name} {version} {jurisdiction} License"
            ]
