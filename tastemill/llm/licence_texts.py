"""Built-in licence reference data: short licence texts, digests of long ones, headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence categories, from least to most restrictive.
CATEGORIES = (
    "public domain",
    "permissive",
    "copyleft",
    "unclassified",
    "no derivatives",
    "non-commercial",
    "reserved",
)

# Maps each SPDX id to its category, followed by the aliases used in notices.
LICENCES = {
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD License", "New BSD License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "no derivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("public domain", "CC0", "CC0 1.0 Universal"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "ISC": ("permissive",),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("permissive",),
    "MPL-1.1": ("copyleft", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public domain",),
    "Zlib": ("permissive",),
}

# Licence families whose SPDX ids take an "-only" or "-or-later" suffix.
GNU_FAMILIES = ("AGPL", "GFDL", "GPL", "LGPL")

# Notices follow the template "<subject> <verb> under <licence name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "Content is",
    "Text is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_THIRD_CLAUSE_AUTHOR_VARIANT = """
3. The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.
"""

BOOST = """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software
is furnished to do so, all subject to the following:

The copyright notices in the Software and this entire statement, including the above license grant, this restriction
and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative
works of the Software, unless such copies or derivative works are solely in the form of machine-executable object code
generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE
COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

# Standard source file headers recommended by the stewards of the long licences.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEXTS = {
    "0BSD": ISC.format(""),
    "AGPL-3.0": GNU_HEADER.format("Affero General", 3),
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": BSD.format(""),
    "BSD-3-Clause": BSD.format(BSD_THIRD_CLAUSE),
    "BSL-1.0": BOOST,
    "GPL-2.0": GNU_HEADER.format("General", 2),
    "GPL-3.0": GNU_HEADER.format("General", 3),
    "ISC": ISC.format(ISC_CONDITION),
    "LGPL-3.0": GNU_HEADER.format("Lesser General", 3),
    "MIT": MIT,
    "MPL-2.0": MOZILLA_HEADER,
    "Zlib": ZLIB,
}
TITLES = ("", "{0} License", "The {0} License ({0})")

# Dated headings at the start of the long licences' full texts.
HEADINGS = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
}

# Signatures of the long licences' published texts, from ``licences.text_signature``: the first two canonical words,
# the canonical length and the digest. A licence with a "how to apply" appendix has three entries: the full text, the
# text up to and including the line "END OF TERMS AND CONDITIONS", and the text before that line.
LONG_TEXTS = (
    ("Apache-2.0", "apache license", 9399, "61ec55f353f656f3a61ecdf07744ee08"),
    ("Apache-2.0", "apache license", 8462, "1f94f3ce75a385fe2ae64566361b6e33"),
    ("Apache-2.0", "apache license", 8434, "e1dc6f30ef7dcf93e7f0be3d8a23b1de"),
    ("CC0-1.0", "creative commons", 6347, "8926ee88088c26a13913cb68dbbe37e9"),
    ("GFDL-1.2", "gnu free", 18305, "1c86d9da030efdede75a06773b8db86b"),
    ("GFDL-1.3", "gnu free", 20607, "68b47965e8d2abc810dd312e9735fdee"),
    ("GPL-1.0", "gnu general", 11096, "9962a9084ea3e09b98366c74d4c81e76"),
    ("GPL-1.0", "gnu general", 8869, "a7cea3510ee32394b33448f4614f717d"),
    ("GPL-1.0", "gnu general", 8841, "36b451dad95c6d12f5144fdda182d314"),
    ("GPL-2.0", "gnu general", 16164, "d6c8414c45ea4d71e02b83abb3249265"),
    ("GPL-2.0", "gnu general", 13669, "d07ee075c41e94aa022e2db9028f9afd"),
    ("GPL-2.0", "gnu general", 13641, "0702c00fc5690a9c01fd5679346df077"),
    ("GPL-3.0", "gnu general", 31508, "9efbd3634808f71c37a6fac5a0ea99d2"),
    ("GPL-3.0", "gnu general", 29204, "a1c95a4e367773690b7a0b7281f23a8c"),
    ("GPL-3.0", "gnu general", 29176, "1adcbd406d3b445c007c4b40b8541e21"),
    ("LGPL-2.0", "gnu library", 22540, "13ddba9486651c0dfc48feac2864284e"),
    ("LGPL-2.0", "gnu library", 20797, "a0525536f4c772ed38209abc5b18ce5e"),
    ("LGPL-2.0", "gnu library", 20769, "457df108738d94f1744c9b63f7997cc9"),
    ("LGPL-2.1", "gnu lesser", 23484, "614d5279bc0ac641d77a5046d8f7691c"),
    ("LGPL-2.1", "gnu lesser", 21742, "c491abeed348561e142dee37089a92c2"),
    ("LGPL-2.1", "gnu lesser", 21714, "92d068a2ef7fb45bc7730566a74d2a10"),
    ("LGPL-3.0", "gnu lesser", 6501, "8425b656058d0831d0122462e76c222b"),
    ("MPL-1.1", "mozilla public", 21280, "dd7837c0c8b79eab0f6f93cdf8aa1aa5"),
    ("MPL-2.0", "mozilla public", 13658, "b72c8920855b524b3cfa029a1a5cbb40"),
)


def built_in_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(licence, category, text)`` for every built-in licence text, heading and notice."""
    yield ALL_RIGHTS_RESERVED, "reserved", "All rights reserved."
    yield "BSD-3-Clause", "permissive", BSD.format(BSD_THIRD_CLAUSE_AUTHOR_VARIANT)
    for licence, heading in HEADINGS.items():
        yield licence, LICENCES[licence][0], heading
    for licence, text in TEXTS.items():
        for title in TITLES:
            yield licence, LICENCES[licence][0], f"{title.format(licence)}\n\n{text}"
    for licence, (category, *names) in LICENCES.items():
        for suffix in (
            ("", "-only", "-or-later") if licence.startswith(GNU_FAMILIES) else ("",)
        ):
            yield licence + suffix, category, f"SPDX-License-Identifier: {licence}{suffix}"
        names = [licence, *names]
        names += [f"{name} License" for name in names if "license" not in name.lower()]
        for subject, verb, name in product(NOTICE_SUBJECTS, NOTICE_VERBS, names):
            yield licence, category, f"{subject} {verb} under {name}"
