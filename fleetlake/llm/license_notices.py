"""Common license notice templates, keyed by SPDX identifier.

Templates cover license names, standard headers, and the full text of short licenses. The full text of a long license
already contains its name and header. Matching ignores case and punctuation.
"""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
    THE SOFTWARE."""

_APACHE_TERMS = """
    under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
    License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License."""

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ADVERTISING = """
    All advertising materials mentioning features or use of this software must display the following acknowledgement:
    This product includes software developed by the copyright holder."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
    AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
    liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
    for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
    following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote
    the original software. If you use this software in a product, an acknowledgment in the product documentation would
    be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
    misrepresented as being the original software. 3. This notice may not be removed or altered from any source
    distribution."""

_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
_UNLICENSE_GRANT = """
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
    or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""


def _build_bsd_notices(num_clauses: int, conditions: str) -> tuple[str, ...]:
    name = f"BSD-{num_clauses}-Clause"
    return (
        f"{name} License",
        f"SPDX-License-Identifier: {name}",
        conditions,
        conditions + _BSD_DISCLAIMER,
    )


def _build_gnu_notices(spdx_id: str, variant: str, version: str) -> tuple[str, ...]:
    """Build the notices for a GNU license from the shared header, which differs only by license name and version.

    Even for a single license, real headers vary in whether they say "program" or "library" and in the closing address.
    """
    name = f"GNU {variant} Public License"
    grant = f"""
        is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
        Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
    disclaimer = f"""
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You
        should have received a copy of the {name} along with this"""
    return (
        f"{name}, version {version}",
        f"SPDX-License-Identifier: {spdx_id}",
        grant,
        grant + disclaimer,
    )


NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        _MIT_GRANT,
        _MIT_GRANT + _MIT_REST,
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        _APACHE_TERMS,
    ),
    "BSD-2-Clause": _build_bsd_notices(2, _BSD_CLAUSES),
    "BSD-3-Clause": _build_bsd_notices(3, f"{_BSD_CLAUSES} 3. {_BSD_ENDORSEMENT}"),
    "BSD-4-Clause": _build_bsd_notices(
        4, f"{_BSD_CLAUSES} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}"
    ),
    "ISC": (
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        _ISC_GRANT,
        _ISC_GRANT + _ISC_DISCLAIMER,
    ),
    "Zlib": ("under the zlib License", "SPDX-License-Identifier: Zlib", _ZLIB),
    "GPL-2.0": _build_gnu_notices("GPL-2.0", "General", "2"),
    "GPL-3.0": _build_gnu_notices("GPL-3.0", "General", "3"),
    "LGPL-2.0": _build_gnu_notices("LGPL-2.0", "Library General", "2"),
    "LGPL-2.1": _build_gnu_notices("LGPL-2.1", "Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_notices("LGPL-3.0", "Lesser General", "3"),
    "AGPL-3.0": _build_gnu_notices("AGPL-3.0", "Affero General", "3"),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        _MPL_HEADER,
    ),
    "Unlicense": (_UNLICENSE_OPENING, _UNLICENSE_OPENING + _UNLICENSE_GRANT),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    **{
        f"CC-{code}-4.0": (f"CC {code} 4.0", f"Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS_TERMS.items()
    },
    **{f"CC-{code}-3.0": (f"CC {code} 3.0",) for code in _CREATIVE_COMMONS_TERMS},
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}
