"""Built-in license templates: names, short notices and full license texts."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license template whose ``kind`` is ``name``, ``notice`` or ``text`` (the full license)."""

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


_HOLDER = "<<var;name=holder>>"
_WORK = "<<var;name=work;words=3>>"
_ITEM = "<<var;name=bullet;words=1>>"
_VERSION = _optional("version") + _optional("v")
_FSF_CLAUSE = _optional("as published by the Free Software Foundation") + _optional(
    "either"
)

NAMES = (
    Template("gpl", "name", "GNU General Public License"),
    Template("apache", "name", "Apache License"),
    Template("cc-by", "name", "CC BY"),
    Template("mit", "name", "MIT License"),
)

# The GNU licenses with their published versions, and the Creative Commons terms and versions.
_GNU = {
    "gpl": ("GNU General Public License", ("1.0", "2.0", "3.0")),
    "lgpl": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "agpl": ("GNU Affero General Public License", ("3.0",)),
    "gfdl": ("GNU Free Documentation License", ("1.1", "1.2", "1.3")),
}
_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_NOTICES = (
    *(
        (
            f"{label}-{version}",
            f"{name}{_FSF_CLAUSE}{_VERSION}{version.removesuffix('.0')}",
        )
        for label, (name, versions) in _GNU.items()
        for version in versions
    ),
    *(
        (f"cc-{code}-{version}", f"{name} {version}")
        for code, terms in _COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in _COMMONS_VERSIONS
    ),
    ("apache-2.0", f"Apache {_optional('Software')} License, {_VERSION} 2.0"),
    ("mpl-2.0", f"Mozilla Public License, {_VERSION} 2.0"),
    ("epl-2.0", f"Eclipse Public License {_VERSION} 2.0"),
    ("bsl-1.0", f"Boost Software License, {_VERSION} 1.0"),
    ("mit", f"under the {_optional('terms of the')} MIT License"),
    ("cc0-1.0", f"CC0 1.0 {_optional('Universal')}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)

# The terms of four short licenses, as officially published.
_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this {_WORK} and
associated documentation files (the {_WORK}), to deal in the {_WORK} without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the {_WORK}, and to permit persons to whom the {_WORK} furnished to do so, subject to
the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the {_WORK}.
THE {_WORK} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_WORK} OR THE
USE OR OTHER DEALINGS IN THE {_WORK}.
"""
_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_ITEM} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_ITEM} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_ITEM} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""

TEMPLATES = (
    *NAMES,
    *(Template(label, "notice", markup) for label, markup in _NOTICES),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)
