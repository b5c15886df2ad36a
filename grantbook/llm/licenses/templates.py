"""Default templates for matching common licences. Any DataFrame of ``license`` and ``text`` can replace them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifier for a bare "all rights reserved". It often precedes a licence, which then takes precedence.
PROPRIETARY = "LicenseRef-Proprietary"
# Identifier suffix for a *referral*: a notice that names only a licence family and defers to the licence file.
REFERRAL_SUFFIX = "-*"

# SPDX identifiers mapped to their common names.
_LICENSE_NAMES = {
    "0BSD": ["the BSD Zero Clause License"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "the Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "the Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC-ND 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND-4.0": [
        "the Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-4.0": [
        "the Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["the CC0 1.0 Universal Public Domain Dedication", "CC0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["the MIT License", "MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "MPL 2.0"],
    "Unlicense": ["the Unlicense"],
}
_REFERRAL_NAMES = {
    "BSD-*": ["a BSD-style license", "the BSD-style license", "BSD"],
    "MIT-*": ["an MIT-style license", "the MIT-style license"],
}
_REFERRAL_TEMPLATES = (
    "Distributed under the terms of {}. See the LICENSE file for details.",
    "This source code is licensed under {} found in the LICENSE file in the root directory of this source tree.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "Licensed under {}. See License.txt in the project root for license information.",
    "License: {}, see LICENSE for details.",
)
_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)
_TAG_TEMPLATES = ("SPDX-License-Identifier: {}", "License: {}")

# Standard headers and short licence texts, as officially published.
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at
    your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
    ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the GNU {kind} Public License for more details. You should have received a copy of the GNU {kind} Public
    License along with this program. If not, {where}."""
_GNU_SOURCES = (
    "see <https://www.gnu.org/licenses/>",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
)
_GNU_LICENSES = (
    *(
        ("GPL-1.0", "General", "1"),
        ("GPL-2.0", "General", "2"),
        ("GPL-3.0", "General", "3"),
    ),
    *(("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2")),
    *(
        ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3"),
    ),
)
_APACHE_HEADER = """
    {opening} under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
    permissions and limitations under the License."""
_APACHE_OPENINGS = (
    "Licensed",
    """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
    NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF
    licenses this file to You""",
)
_ISC_TEXT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted{condition}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
    TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR
    BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
    LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
    OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS
    AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_LICENSE_TEXTS = {
    "0BSD": _ISC_TEXT.format(condition=""),
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC_TEXT.format(condition=_ISC_CONDITION),
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize
        copyright laws, the author or authors of this software dedicate any and all copyright interest in the
        software to the public domain. We make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
        perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For
        more information, please refer to <https://unlicense.org>""",
    PROPRIETARY: "All rights reserved.",
}
# Verbatim texts of the longer licences, one file each, named by SPDX identifier.
_FULL_TEXTS_DIR = Path(__file__).with_name("texts")
# Text after this marker explains how to apply the licence and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_template_texts() -> list[tuple[str, str]]:
    """Return ``(license, text)`` pairs for standard headers, short and full texts, one-line notices and SPDX tags."""
    full_texts = {
        path.stem: path.read_text("utf-8")
        for path in sorted(_FULL_TEXTS_DIR.glob("*.txt"))
    }
    return [
        *_LICENSE_TEXTS.items(),
        ("0BSD", f"BSD Zero Clause License {_LICENSE_TEXTS['0BSD']}"),
        *(
            ("Apache-2.0", _APACHE_HEADER.format(opening=opening))
            for opening in _APACHE_OPENINGS
        ),
        *(
            (license_id, _GNU_HEADER.format(kind=kind, version=version, where=source))
            for license_id, kind, version in _GNU_LICENSES
            for source in _GNU_SOURCES
        ),
        *full_texts.items(),
        *(
            (license_id, text.partition(_END_OF_TERMS)[0])
            for license_id, text in full_texts.items()
            if _END_OF_TERMS in text
        ),
        *_expand_templates((*_NOTICE_TEMPLATES, *_REFERRAL_TEMPLATES), _LICENSE_NAMES),
        *(
            (license_id, template.format(license_id))
            for license_id in _LICENSE_NAMES | full_texts
            for template in _TAG_TEMPLATES
        ),
    ]


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from :func:`load_template_texts` plus common notices that refer to a licence file."""
    rows = load_template_texts() + _expand_templates(
        _REFERRAL_TEMPLATES, _REFERRAL_NAMES
    )
    licenses, texts = (F.lit(list(values)) for values in zip(*rows))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )


def _expand_templates(
    templates: tuple[str, ...], names: dict[str, list[str]]
) -> list[tuple[str, str]]:
    return [
        (license_id, template.format(name))
        for license_id in names
        for name in names[license_id]
        for template in templates
    ]
