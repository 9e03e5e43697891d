"""How licenses are named and worded, by SPDX identifier.

``NAMES`` holds the words that name a license and its version.  ``TEXTS`` holds
longer wordings, each with the phrases that tell it from other licenses: full
texts where they are short, and the usual file headers.  The full texts of the
other licenses run to thousands of words and are known by their headings.
"""

from __future__ import annotations


def _versions(number: str) -> list[str]:
    numbers = [number] if "." in number else [number, f"{number}.0"]
    return [f"{word}{n}" for n in numbers for word in ("version ", "v", "v ", "")]


def _gnu(kind: str, short: str, number: str) -> list[str]:
    name = f"GNU {kind}General Public License"
    return [
        text
        for v in _versions(number)
        for text in (f"{name} {v}", f"{name} {short} {v}", f"{v} of the {name}", f"{short} {v}", f"{short}{v}")
    ]


def _creative_commons(kind: str, short: str) -> list[str]:
    name = f"Creative Commons {kind}"
    return [
        f"{name} 4.0 International License",
        f"{name} 4.0 International Public License",
        f"{name} 4.0 International",
        f"{name} 4.0",
        f"{short} 4.0 International",
        f"{short} 4.0",
    ]


NAMES = {
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3"),
    "Apache-2.0": [f"Apache {word}{v}" for v in _versions("2") for word in ("License ", "Software License ", "")],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "BSD-style license"],
    "CC-BY-4.0": _creative_commons("Attribution", "CC BY"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "CC BY-NC"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "CC BY-SA"),
    "GPL-2.0": _gnu("", "GPL", "2"),
    "GPL-3.0": _gnu("", "GPL", "3"),
    "ISC": ["ISC License", "ISC"],
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3"),
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": [f"{name} {v}" for v in _versions("2") for name in ("Mozilla Public License", "MPL")],
    "Unlicense": ["The Unlicense"],
}

_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_APACHE_END = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""


def _headed(heading: str, text: str, *phrases: str) -> list[tuple[str, tuple[str, ...]]]:
    """``text`` alone, after a copyright line and after its heading too."""
    return [(start + text, phrases) for start in ("", "All rights reserved. ", f"{heading} Copyright (c) ")]


def _gnu_headers(kind: str, number: str) -> list[tuple[str, tuple[str, ...]]]:
    name = f"GNU {kind}General Public License"
    start = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, "
    )
    later = f"{start}either version {number} of the License, or (at your option) any later version."
    end = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"{name} for more details. You should have received a copy of the {name} along with this program."
    )
    texts = (f"{start}version {number}.", f"{start}version {number}.{end}", later, later + end)
    return [(text, (name, f"version {number}")) for text in texts]


TEXTS = {
    "AGPL-3.0": _gnu_headers("Affero ", "3"),
    "Apache-2.0": [(text, ("Apache License Version 2.0",)) for text in (_APACHE, _APACHE + _APACHE_END)],
    "BSD-2-Clause": _headed("BSD 2-Clause License", _BSD_2 + _AS_IS, "Redistribution and use in source and binary forms"),
    "BSD-3-Clause": _headed("BSD 3-Clause License", _BSD_2 + _BSD_3 + _AS_IS, "endorse or promote products"),
    "GPL-2.0": _gnu_headers("", "2"),
    "GPL-3.0": _gnu_headers("", "3"),
    "ISC": _headed("ISC License", _ISC, "with or without fee is hereby granted"),
    "LGPL-2.1": _gnu_headers("Lesser ", "2.1"),
    "LGPL-3.0": _gnu_headers("Lesser ", "3"),
    "MIT": _headed("MIT License", _MIT, "Permission is hereby granted free of charge"),
    "MPL-2.0": [(_MPL, ("Mozilla Public License v 2.0",))],
    "Unlicense": [(_UNLICENSE, ("free and unencumbered software",))],
}
