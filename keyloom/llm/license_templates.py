"""Templates for common licenses and notices, in :mod:`keyloom.llm.token_automata` markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A label and its template markup. A *mention* only names a license, so is weaker evidence."""

    label: str
    markup: str
    is_mention: bool = False


def _optional(markup: str) -> str:
    return f"<<beginOptional>> {markup} <<endOptional>>"


def _replaceable(name: str, match: str = ".+") -> str:
    return f'<<var;name="{name}";match="{match}">>'


_COPYRIGHT_HOLDER = _replaceable("holder")
_LICENSED_UNDER = (
    f"{_replaceable('verb', 'licensed|licenced|released|distributed|available|published')} under "
    f"{_optional('the terms of')} {_replaceable('article', '|a|an|the')}"
)
_SPDX_PREFIX = "SPDX-License-Identifier:"


def _version_markup(version: int) -> str:
    variants = (
        f"{prefix}{version}{suffix}"
        for prefix in ("version ", "v", "v ", "")
        for suffix in ("", ".0")
    )
    return _replaceable("version", "|".join(variants))


def _build_gnu_templates(label: str, name: str, version: int) -> list[Template]:
    short_name = label.partition("-")[0]
    name_markup = _replaceable(
        "name", f"GNU {name} License|GNU {short_name}|{short_name}"
    )
    grant = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} License as published by the Free Software Foundation, {_optional('either')} "
        f"version {version} {_optional('of the License, or (at your option) any later version')}"
    )
    variants = [
        f"{_LICENSED_UNDER} {name_markup} {_version_markup(version)}",
        grant,
        f"{_SPDX_PREFIX} {label}",
    ]
    return [Template(label, markup) for markup in variants]


def _build_creative_commons_template(terms: str, full_terms: str) -> Template:
    name = _replaceable(
        "name", f"CC BY-{terms}|Creative Commons Attribution-{full_terms}"
    )
    version = _replaceable("version", "1.0|2.0|2.5|3.0|4.0|license|licence")
    return Template(
        f"cc-by-{terms}".lower(), f"{_optional(_LICENSED_UNDER)} {name} {version}"
    )


_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of
{_replaceable("software")}, to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")} shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: {_optional("1.")} Redistributions of source code
must retain the above copyright notice, this list of conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""

_BSD_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
"""

_APACHE = f"""
{_LICENSED_UNDER} Apache {_optional("License")} {_version_markup(2)}
{_optional('(the "License"); you may not use this file except in compliance with the License')}
"""

TEMPLATES = (
    Template("gpl", "GNU General Public License", is_mention=True),
    Template("apache", "Apache License", is_mention=True),
    Template("cc-by", "CC BY", is_mention=True),
    Template("mit", "MIT License", is_mention=True),
    Template("apache-2.0", _APACHE),
    Template("apache-2.0", f"{_SPDX_PREFIX} Apache-2.0"),
    Template("mit", _MIT),
    Template("mit", f"{_LICENSED_UNDER} MIT License"),
    Template("mit", f"{_SPDX_PREFIX} MIT"),
    Template("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("isc", _ISC),
    Template(
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_version_markup(2)}",
    ),
    *_build_gnu_templates("gpl-2.0", "General Public", 2),
    *_build_gnu_templates("gpl-3.0", "General Public", 3),
    *_build_gnu_templates("lgpl-3.0", "Lesser General Public", 3),
    *_build_gnu_templates("agpl-3.0", "Affero General Public", 3),
    _build_creative_commons_template("SA", "ShareAlike"),
    _build_creative_commons_template("ND", "NoDerivatives"),
    _build_creative_commons_template("NC", "NonCommercial"),
    _build_creative_commons_template("NC-SA", "NonCommercial-ShareAlike"),
    _build_creative_commons_template("NC-ND", "NonCommercial-NoDerivatives"),
    Template(
        "cc0-1.0", f"{_optional(_LICENSED_UNDER)} CC0 1.0 {_optional('Universal')}"
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "all-rights-reserved",
        f"{_optional(f'Copyright {_COPYRIGHT_HOLDER}')} All rights reserved",
    ),
)
