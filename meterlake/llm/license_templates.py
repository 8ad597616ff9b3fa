"""Default templates for the license scanner, labeled with SPDX identifiers where available."""

from __future__ import annotations

import re
from itertools import chain, product, starmap
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for one wording of a ``license``.

    In ``text``, ``<<...>>`` marks a placeholder, such as the copyright holder. ``[[...]]`` marks the license name
    and version, where any mismatch indicates a different license.
    """

    license: str
    text: str

    @property
    def example(self) -> str:
        """The template text with the markup delimiters removed."""
        return re.sub(r"<<|>>|\[\[|\]\]", "", self.text)


# Word stems that indicate legal text. Only text near one of these keywords is compressed.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "software",
    "domain",
    "cc0",
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Standard full texts of the MIT, ISC and BSD licenses, and standard notices for the Apache, GNU and MPL licenses.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<THE
AUTHORS OR COPYRIGHT HOLDERS>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<THE AUTHOR>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<THE AUTHOR>> BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{further_clause}
THIS SOFTWARE IS PROVIDED BY <<THE COPYRIGHT HOLDERS AND CONTRIBUTORS>> "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<THE COPYRIGHT HOLDER OR CONTRIBUTORS>> BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of <<the copyright holder>> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
APACHE_NOTICE = """
Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
GPL_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the [[{name}]] as published by the
Free Software Foundation, either [[version {version}]] <<of the License,>> [[or (at your option) any later version]].
"""
GFDL_NOTICE = """
Permission is granted to copy, distribute and/or modify this document under the terms of the [[{name}, Version
{version} or any later version]] published by the Free Software Foundation
"""
MPL_NOTICE = """
This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of the MPL was not
distributed with this file, You can obtain one at <<https>>://mozilla.org/MPL/2.0/.
"""
OLD_MPL_NOTICE = """
The contents of this file are subject to the [[Mozilla Public License Version 1.1]] (the "License"); you may not use
this file except in compliance with the License.
"""

# Identifier, name, version and date of the GNU licenses.
GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
)
# Opening words of the other long license texts.
TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "Artistic-1.0": 'The "Artistic License". Preamble',
    "Artistic-2.0": "The Artistic License 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "MPL-1.1": "Mozilla Public License Version 1.1. 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0. 1. Definitions",
}
# Names of the other software licenses as they appear in one-line notices.
LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}
CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# Full names of the Creative Commons license elements, by version.
CREATIVE_COMMONS_NAMES = {
    "3.0": {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivs",
        "SA": "ShareAlike",
    },
    "4.0": {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    },
}


def _gnu_wordings(
    key: str, name: str, version: str, date: str
) -> list[tuple[str, str]]:
    notice = GFDL_NOTICE if key.startswith("GFDL") else GPL_NOTICE
    return [
        (f"{key}-or-later", notice.format(name=name, version=version)),
        (key, f"under the [[{name}, version {version}]]"),
        (key, f"[[{name}, Version {version}, {date}]]"),
    ]


def _creative_commons_wordings(terms: str, version: str) -> list[tuple[str, str]]:
    name = "-".join(CREATIVE_COMMONS_NAMES[version][term] for term in terms.split("-"))
    notices = (
        f"licensed under [[CC {terms} {version}]]",
        f"licensed under <<a>> [[Creative Commons {name} {version}]]",
    )
    return [(f"CC-{terms}-{version}", notice) for notice in notices]


_WORDINGS = (
    ("MIT", MIT_TEXT),
    ("ISC", ISC_TEXT),
    ("BSD-2-Clause", BSD_TEXT.format(further_clause="")),
    ("BSD-3-Clause", BSD_TEXT.format(further_clause=BSD_THIRD_CLAUSE)),
    ("Apache-2.0", APACHE_NOTICE),
    ("MPL-1.1", OLD_MPL_NOTICE),
    ("MPL-2.0", MPL_NOTICE),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((key, f"[[{title}]]") for key, title in TITLES.items()),
    *((key, f"under the [[{name}]]") for key, name in LICENSE_NAMES.items()),
    *chain.from_iterable(starmap(_gnu_wordings, GNU_LICENSES)),
    *chain.from_iterable(
        starmap(
            _creative_commons_wordings,
            product(CREATIVE_COMMONS_TERMS, CREATIVE_COMMONS_NAMES),
        )
    ),
)
_SPDX_IDS = dict.fromkeys(
    [*(key for key, _ in _WORDINGS), *(f"{key}-only" for key, *_ in GNU_LICENSES)]
)

DEFAULT_TEMPLATES = (
    *starmap(LicenseTemplate, _WORDINGS),
    *(LicenseTemplate(key, f"SPDX-License-Identifier: [[{key}]]") for key in _SPDX_IDS),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved."),
)
