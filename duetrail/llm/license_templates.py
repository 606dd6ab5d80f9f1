"""Templates for common license texts and the one-line notices that refer to them.

Square brackets mark required phrases, which distinguish a license from similar ones. A match must
contain each required phrase verbatim, with no inserted words, near its expected position. Long
licenses are stored in the `license_texts` directory, as published by their license stewards.
"""

from __future__ import annotations

import re
from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license, where `license` is the SPDX identifier."""

    license: str
    form: str
    text: str


_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. {clause}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_NO_EVIL_CLAUSE = "The Software shall be used for [Good, not Evil]."
_ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above [copyright notice] and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_NO_ENDORSEMENT_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission.
"""
_ADVERTISING_CLAUSE = """
All [advertising materials] mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
_APACHE_HEADER = """
Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
[GNU {kind} Public License] as published by the Free Software Foundation, either
[version {version}] of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License
for more details.
"""
_GNU_WORDINGS = (
    ("header", _GNU_HEADER),
    (
        "notice",
        "is licensed under the [GNU {kind} Public License], [version {version}]",
    ),
    ("notice", "under [version {version} of the GNU {kind} Public License]"),
    ("notice", "under the [GNU {kind} Public License v{version}]"),
    ("notice", "licensed under the [{family}v{version}]"),
    ("notice", "licensed under the [{family}-{version}]"),
)
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_TEXT = """
This is free and [unencumbered] software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_CC_WORDINGS = (
    ("name", "[Creative Commons {terms} {version}] {scope} License"),
    ("notice", "licensed under [CC {short} {version}]"),
    ("link", "[creativecommons.org/licenses/{short}/{version}]"),
)
# An SPDX tag holds either a single license or an AND/OR expression with additional licenses.
_TAG = "[SPDX-License-Identifier: {}]"
_FURTHER_OPERANDS = ("[AND {}]", "[OR {}]")

# Maps spelling variants to their canonical form. Applied to both templates and documents.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "Non-Commercial": "NonCommercial",
    "Share Alike": "ShareAlike",
    "NoDerivs": "NoDerivatives",
    "No Derivs": "NoDerivatives",
    "No Derivatives": "NoDerivatives",
    "No Derivative Works": "NoDerivatives",
}
# (family, kind, version) for each GNU license.
_GNU_LICENSES = (
    ("GPL", "General", "1"),
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Library General", "2"),
    ("LGPL", "Lesser General", "2"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"),
    ("AGPL", "Affero General", "3"),
)
# Creative Commons terms by abbreviation, and the scope name used by each version.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_SCOPES = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def read_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Load a template from each `<identifier>.txt` in a directory of full license texts.

    The GNU licenses are very similar to each other, so their titles are marked as required phrases.
    """

    def read_and_mark_title(path: Path) -> str:
        text = path.read_text(encoding="utf-8").replace("[", "(").replace("]", ")")
        return re.sub(r"\A\s*(GNU [A-Za-z\s]+Version [0-9.]+)", r"[\1]", text).strip()

    return [
        LicenseTemplate(path.stem, "text", read_and_mark_title(path))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT_TEXT.format(clause="")),
    LicenseTemplate("MIT", "notice", "released under the [MIT License]"),
    LicenseTemplate("JSON", "text", _MIT_TEXT.format(clause=_NO_EVIL_CLAUSE)),
    LicenseTemplate("ISC", "text", _ISC_TEXT),
    LicenseTemplate("ISC", "notice", "released under the [ISC License]"),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_TEXT.format(clause="")),
    LicenseTemplate(
        "BSD-2-Clause", "notice", "licensed under the [BSD 2-Clause] License"
    ),
    LicenseTemplate(
        "BSD-3-Clause", "text", _BSD_TEXT.format(clause=_NO_ENDORSEMENT_CLAUSE)
    ),
    LicenseTemplate(
        "BSD-3-Clause", "notice", "licensed under the [BSD 3-Clause] License"
    ),
    LicenseTemplate(
        "BSD-4-Clause",
        "text",
        _BSD_TEXT.format(clause=_ADVERTISING_CLAUSE + _NO_ENDORSEMENT_CLAUSE),
    ),
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "notice", "licensed under the [Apache] License, Version [2.0]"
    ),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER),
    LicenseTemplate(
        "MPL-2.0",
        "notice",
        "licensed under the [Mozilla] Public License, version [2.0]",
    ),
    LicenseTemplate("Unlicense", "header", _UNLICENSE_TEXT),
    LicenseTemplate(
        "CC0-1.0", "notice", "[CC0] 1.0 Universal Public Domain Dedication"
    ),
    LicenseTemplate("CC0-1.0", "name", "[CC0 1.0 Universal]"),
    LicenseTemplate("CC0-1.0", "link", "[creativecommons.org/publicdomain/zero/1.0]"),
    *read_templates(Path(__file__).with_name("license_texts")),
    *(
        LicenseTemplate(
            f"{family}-{float(version)}",
            form,
            pattern.format(family=family, kind=kind, version=version),
        )
        for family, kind, version in _GNU_LICENSES
        for form, pattern in _GNU_WORDINGS
    ),
    *(
        LicenseTemplate(
            f"CC-{abbrev}-{version}",
            form,
            pattern.format(short=abbrev, terms=terms, version=version, scope=scope),
        )
        for abbrev, terms in _CC_TERMS.items()
        for version, scope in _CC_SCOPES.items()
        for form, pattern in _CC_WORDINGS
    ),
)
TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, "tag", pattern.format(spdx_id))
        for spdx_id in dict.fromkeys(template.license for template in _TEXT_TEMPLATES)
        for pattern in (_TAG, *(_FURTHER_OPERANDS if "-" in spdx_id else ()))
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "notice", "[All rights reserved]"
    ),
)
