"""Templates for the names, notices and full texts of common public licenses. See ``automata`` for the markup syntax."""

from dataclasses import dataclass

# Match strength: how strongly a match indicates that a text is under a license.
NAME, NOTICE, FULL_TEXT = 0.5, 0.8, 1.0


@dataclass(frozen=True)
class LicenseTemplate:
    label: str
    strength: float
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


def _version(number: str) -> str:
    variants = sorted({number, number.removesuffix(".0")})
    return _one_of(
        *(
            f"{prefix}{digits}"
            for prefix in ("version ", "v. ", "v", "")
            for digits in variants
        )
    )


_LICENSE = _one_of("license", "licence")
_UNDER = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under "
    f"{_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
)
_COPYRIGHT = _optional('Copyright <<var;name="year and holder";words="1-20">>')
_HOLDER = '<<var;name="holder";words="1-12">>'
_SOFTWARE = _one_of("Software", "Materials")

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
{_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} {_one_of("is", "are")} furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice {_optional("including the next paragraph")}
shall be included in all copies or substantial portions of the {_SOFTWARE}. THE {_SOFTWARE} {_one_of("IS", "ARE")}
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT
SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE {_SOFTWARE} OR THE USE OR OTHER DEALINGS IN THE
{_SOFTWARE}."""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: {_optional("1.")} Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. {_optional("2.")} Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER = f"""{_COPYRIGHT} Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at <<var;name="address";words="1-12">>
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_LICENSES = {
    "gpl-2.0": "",
    "gpl-3.0": "",
    "lgpl-2.1": "Lesser",
    "lgpl-3.0": "Lesser",
    "agpl-3.0": "Affero",
}
_CREATIVE_COMMONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CREATIVE_COMMONS_TERMS = {
    "by": _one_of("BY", "Attribution"),
    "nc": _one_of("NC", "NonCommercial", "Non-Commercial"),
    "nd": _one_of("ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": _one_of("SA", "ShareAlike", "Share Alike"),
}


def _gnu_notice(label: str) -> str:
    return (
        f"under {_optional('the terms of')} the {_optional('GNU')} {_GNU_LICENSES[label]} General Public {_LICENSE} "
        f"{_optional('as published by the Free Software Foundation')} {_optional('either')} {_version(label[-3:])}"
    )


def _creative_commons_notice(terms: str) -> str:
    conditions = " ".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
    suffix = _one_of("1.0", "2.0", "2.5", "3.0", "4.0", "license", "licence")
    return f"{_UNDER} {_one_of('CC', 'Creative Commons')} {conditions} {suffix}"


NAME_TEMPLATES = (
    LicenseTemplate("mit", NAME, "MIT License"),
    LicenseTemplate("apache", NAME, "Apache License"),
    LicenseTemplate("gpl", NAME, "General Public License"),
)
STANDARD_TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate("mit", FULL_TEXT, _MIT),
    LicenseTemplate("isc", FULL_TEXT, _ISC),
    LicenseTemplate("bsd-2-clause", FULL_TEXT, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause",
        FULL_TEXT,
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate("apache-2.0", FULL_TEXT, _APACHE_HEADER),
    LicenseTemplate("mit", NOTICE, f"{_UNDER} MIT {_LICENSE}"),
    LicenseTemplate(
        "apache-2.0", NOTICE, f"{_UNDER} Apache {_LICENSE} {_version('2.0')}"
    ),
    LicenseTemplate(
        "mpl-2.0",
        NOTICE,
        f"subject to the terms of the Mozilla Public {_LICENSE} {_version('2.0')}",
    ),
    LicenseTemplate(
        "cc0-1.0",
        NOTICE,
        f"{_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    LicenseTemplate(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("all-rights-reserved", NAME, f"{_COPYRIGHT} All rights reserved."),
    *(LicenseTemplate(label, NOTICE, _gnu_notice(label)) for label in _GNU_LICENSES),
    *(
        LicenseTemplate(f"cc-{terms}", NOTICE, _creative_commons_notice(terms))
        for terms in _CREATIVE_COMMONS
    ),
)
