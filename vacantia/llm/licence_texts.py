"""Published licence texts and common one-line notices, by SPDX identifier.

Copyright lines are left out of the short ones; the lookup ignores them
anyway. Long licences are in ``licence_files``, named by identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_END = "END OF TERMS AND CONDITIONS"
_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_FORMER_ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
                     "675 Mass Ave, Cambridge, MA 02139, USA")


def _editions(text: str) -> Iterator[str]:
    """The text as it is in use: with its publisher's former addresses, bullets for numbers, and without the advice after its terms."""
    for edition in dict.fromkeys([text, *(re.sub(_ADDRESS, former, text) for former in _FORMER_ADDRESSES)]):
        yield edition
        if _END in edition:
            yield edition.partition(_END)[0] + _END
            yield edition.partition(_END)[0]
    if text.lstrip().startswith(("Redistribution", "Copyright (c) The Regents")):
        yield re.sub(r"(?m)^[0-9]\. ", "* ", text)


def _long_licences() -> Iterator[tuple[str, str]]:
    for file in sorted(files("vacantia.llm").joinpath("licence_files").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


LICENCES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + WARRANTY),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
""" + WARRANTY),
    *[(name, edition) for name, text in [
        ("BSD-2-Clause", CONDITIONS + DISCLAIMER), ("BSD-3-Clause", CONDITIONS + ENDORSEMENT + DISCLAIMER), *_long_licences(),
    ] for edition in _editions(text)],
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Lines, in canonical form, that stand above the wording of a licence and aren't part of it.
TITLES = [
    "mit license", "the mit license", "mit license mit", "the mit license mit", "isc license", "the isc license",
    "isc license isc", "isc license iscl", "the isc license isc", "bsd zero clause license", "zero clause bsd license",
    "zero clause bsd", "bsd zero clause license 0bsd", "zero clause bsd license 0bsd", "0bsd", "all rights reserved",
    "bsd license", "the bsd license", "new bsd license", "bsd 2 clause license", "the bsd 2 clause license", "simplified bsd license",
    "bsd 2 clause simplified license", "bsd 3 clause license", "the bsd 3 clause license", "bsd 3 clause new or revised license",
]

#: Spellings that mean the same in a licence: as found, as looked up. British first, American second.
SPELLINGS = [
    ("licence", "license"), ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("authoris", "authoriz"),
    ("cancelled", "canceled"), ("catalogue", "catalog"), ("centre", "center"), ("favour", "favor"),
    ("fulfil ", "fulfill "), ("initialis", "initializ"), ("judgement", "judgment"), ("labelling", "labeling"),
    ("merchantibility", "merchantability"), ("organis", "organiz"), ("per cent", "percent"), ("practise", "practice"),
    ("sub license", "sublicense"), ("utilis", "utiliz"), ("whilst", "while"), ("wilful", "willful"),
    ("copyright owner", "copyright holder"), ("https", "http"),
]
