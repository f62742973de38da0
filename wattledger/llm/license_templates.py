"""Texts and notices of common public licenses, in SPDX template markup."""

from __future__ import annotations

# (label, phrase) pairs for phrases that only mention a license family.
MENTIONS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _variable(name: str, pattern: str = ".+") -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSED_UNDER = (
    _optional(
        f"This {_variable('subject', 'work|file|program|software|project|library')} is"
    )
    + _variable("verb", "licensed|released|distributed|published|available")
    + f" under {_optional('the terms of')} {_variable('article', 'the|a|')}"
)
_COPYRIGHT = _optional(f"Copyright {_variable('holder')}")

_MIT = f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice {_optional("(including the next paragraph)")} shall be included in all copies
or substantial portions of the Software. <<beginOptional>> THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
{_variable("holder")} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE. <<endOptional>>"""

_ISC = f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this
software for any purpose with or without fee is hereby granted, provided that the above copyright
notice and this permission notice appear in all copies."""

_BSD_CLAUSES = f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: {_optional("1.")}
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = f"""{_optional("3.")} Neither the name of {_variable("holder")} nor the names of
its contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_variable("holder")} "AS IS"'

_APACHE = f"""{_LICENSED_UNDER} Apache License, {_optional("Version")} 2.0 <<beginOptional>> (the "License");
you may not use this file except in compliance with the License. <<endOptional>>"""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU licenses as (label, name, version), spelled as in their notices.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licenses as (label, full name). The label is also the short name.
_CREATIVE_COMMONS = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_FREE_SOFTWARE = (
    "is free software: you can redistribute it and/or modify it under the terms of the"
)
_PUBLISHER = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)

# (label, template) pairs for texts and notices that grant or withhold a license.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("apache-2.0", _APACHE),
    ("mpl-2.0", _MPL),
    ("unlicense", _UNLICENSE),
    ("cc0-1.0", f"{_LICENSED_UNDER} CC0 {_optional('1.0')}"),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
    *(
        (label, f"{prefix} {name} {_PUBLISHER} version {version}")
        for label, name, version in _GNU_LICENSES
        for prefix in (_LICENSED_UNDER, _FREE_SOFTWARE)
    ),
    *(
        (
            f"{label}-{version}",
            _LICENSED_UNDER
            + _variable("name", f"{label}|Creative Commons {name}")
            + version,
        )
        for label, name in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)
