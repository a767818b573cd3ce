"""Default catalogue of public licence texts and notices used for licence scanning."""

_BSD_SOURCE_AND_BINARY = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License.
"""
_MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
_ZLIB = """\
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

# Full texts and standard headers by SPDX identifier.
TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0-or-later": _GNU_HEADER.format(name="GNU Affero General Public License"),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_SOURCE_AND_BINARY + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_SOURCE_AND_BINARY + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-3.0-or-later": _GNU_HEADER.format(name="GNU General Public License"),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Zlib": _ZLIB,
}
# Digests of licences too long to embed, precomputed with ``licences.build_licence_digests``.
# Licences with a "how to apply" appendix are listed twice: first with it, then without.
LONG_TEXT_DIGESTS = {
    "9b6962c9ab4b44d3b38233ba13180c6095af60c2c2d8a2952cf7be668e2d12db": "Apache-2.0",
    "bc4ceb9d1cabf4dbed1de247cf551e9579c2b3797dcb60491c5a319836250196": "Apache-2.0",
    "3bdc80022d868433593d94cf1951d771882da9ddd4ba1e803d6587c680f334a6": "Artistic-1.0-Perl",
    "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336": "CC0-1.0",
    "9a38d748f33dc0ed2a0d36520026d072e244910da65c4325c57751d88fcad60c": "GFDL-1.2-only",
    "c345d29cc12dec51f97c395bc5f8cd265163dd1115c6e20f6ea2d8d966fd3b4e": "GFDL-1.3-only",
    "756f6859376d175210125605b85cd50e2b8effda4facdad3f72a1ae7190397f5": "GPL-1.0-only",
    "a4cc45ff5c47e683da735a990133cf0b6f6b8cca326c2db7b37362cadf5ec1d9": "GPL-1.0-only",
    "9b9bd3c2c82b1e24bf2266fc2ea5d520edb1318d43a578029369aa89da271f29": "GPL-2.0-only",
    "0da8c38ceda490dc8af62efec5f66270a063c38344e3f8605cfe941993d50c1c": "GPL-2.0-only",
    "ed273e007284897be336b29f654de7addf6760dd3ff78aead6b388ee6dbbb204": "GPL-3.0-only",
    "3df8c56bd4c759979a6eab2335bacf54f8d1be2c07c0645695dbefce36a0430f": "GPL-3.0-only",
    "e3d8911bf42d463071684a349eb34ea02ceb7e476fbd3be713d1a1ea9865ddb1": "LGPL-2.0-only",
    "6aaf0f576ba3ee1a3ab6abe54314089e1688020b823b7462b5e336d47af29288": "LGPL-2.0-only",
    "6b0522cadc5cc2c0050b91ffd0e1553b593d46428a4bdb2f4340f0fb6f51e7de": "LGPL-2.1-only",
    "a636b9ef72039cdf1a7c3b7c4534eed9a5be84ddd3f034af66a4c32221ee4490": "LGPL-2.1-only",
    "d71d856c1b6011eb99a6c48b16a0ceda68535469e9fa670e732e9f71244a1cad": "LGPL-3.0-only",
    "4a771da846325184b5cd57f4c42d6f893145b7da45d6431cc4c6bd6e9f29cd5d": "MPL-1.1",
    "edba2d0361692dadedbc9a4fb0b93623cfcbfc6bb9a37709ee9d9600b9fbc28b": "MPL-2.0",
}
# Licence names as they appear in titles and one-line notices.
_LICENCE_NAMES = {
    "0BSD": ["Zero-Clause BSD License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}
# Creative Commons 4.0 licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")


def get_known_licences() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs for full texts, titled and untitled, and one-line notices."""
    licence_names = _LICENCE_NAMES | {
        f"CC-{abbr}-4.0": [
            f"CC {abbr} 4.0",
            f"Creative Commons {name} 4.0 International License",
        ]
        for abbr, name in _CREATIVE_COMMONS.items()
    }
    catalogue = [
        *TEXTS.items(),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    for licence, titles in licence_names.items():
        catalogue.append((licence, f"SPDX-License-Identifier: {licence}"))
        for title in (
            f"{article} {title}" for title in titles for article in ("", "a", "the")
        ):
            catalogue += [
                (licence, f"{prefix} {title}.") for prefix in _NOTICE_PREFIXES
            ]
            if licence in TEXTS:
                catalogue.append((licence, f"{title}\n\n{TEXTS[licence]}"))
    return catalogue
