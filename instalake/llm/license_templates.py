"""Templates for common license texts and notices.

As in the SPDX license list, `<<beginOptional>>` and `<<endOptional>>` enclose optional text, and
`<<var;match="...">>` marks replaceable text. Matching ignores case, punctuation and line breaks.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern that assigns `label` to matching text. `form` is "mention", "notice" or "license"."""

    label: str
    form: str
    markup: str


def optional(markup: str) -> str:
    """Wrap `markup` in an optional region."""
    return f"<<beginOptional>> {markup} <<endOptional>>"


def either(*alternatives: str) -> str:
    """Return markup for a region that matches any one of `alternatives`."""
    return f'<<var;match="{"|".join(alternatives)}">>'


# Wildcard for arbitrary words, such as a program name or a list of authors.
NAME = '<<var;match=".+">>'

_COPYRIGHT = optional(f"Copyright {NAME}")
_GRANTED = (
    either("licensed", "released", "distributed", "published", "available") + " under"
)
_UNDER_THE = f"{_GRANTED} the {optional('terms of the')}"

# The shortest phrases that identify a license by name.
MENTIONS = (
    Template("mit", "mention", "under the MIT license"),
    Template("apache-2", "mention", "Apache License, Version 2"),
    Template("cc-by-nc", "mention", "CC BY-NC"),
)

_MIT = f"""{optional("MIT License")} {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be included
in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {either("NONINFRINGEMENT", "NON-INFRINGEMENT")}.
IN NO EVENT SHALL {NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{optional("ISC License")} {_COPYRIGHT}
Permission to use, copy, modify, {either("and", "and/or")} distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {NAME} {either("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {NAME} BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = f"""{_COPYRIGHT}
Licensed under the Apache License, Version 2.0 (the "License"); you may not use {NAME} except in compliance with the
License. You may obtain a copy of the License at {either("http", "https")}://www.apache.org/licenses/LICENSE-2.0"""

_MOZILLA_NOTICE = f"""This Source Code {optional("Form")} is subject to the terms of the Mozilla Public License,
{either("v.", "version")} 2.0."""


def _build_bsd_markup(*clauses: str) -> str:
    numbered_clauses = " ".join(
        f"{optional(str(number))} {clause}" for number, clause in enumerate(clauses, 1)
    )
    return f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: {numbered_clauses}
    THIS SOFTWARE IS PROVIDED BY {NAME} "AS IS" AND ANY {either("EXPRESS", "EXPRESSED")} OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED."""


_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    f"""Neither the {either("name", "names")} of {NAME} nor the names of {either("its", "their")} contributors may be
    used to endorse or promote products derived from this software without specific prior written permission.""",
)


def _build_gnu_templates(
    label: str, title: str, version: str
) -> tuple[Template, Template]:
    header = f"""{_COPYRIGHT} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {title} as published by the Free Software Foundation, {optional("either")} version {version}
    {optional("of the License")} {optional("or (at your option) any later version")}"""
    grant = f"{optional('This work is')} {_UNDER_THE} GNU {title}, {either(f'version {version}', f'v{version}')}"
    return Template(label, "notice", header), Template(label, "notice", grant)


def _build_creative_commons_template(label: str, title: str) -> Template:
    version = either("1.0", "2.0", "2.5", "3.0", "4.0")
    license_name = either(label, f"Creative Commons {title}")
    return Template(
        label,
        "notice",
        f"{_GRANTED} {optional(either('a', 'the'))} {license_name} {version}",
    )


TEMPLATES = (
    *MENTIONS,
    Template("mit", "license", _MIT),
    Template("isc", "license", _ISC),
    Template("bsd-2-clause", "license", _build_bsd_markup(*_BSD_CLAUSES[:2])),
    Template("bsd-3-clause", "license", _build_bsd_markup(*_BSD_CLAUSES)),
    Template("apache-2", "notice", _APACHE_NOTICE),
    Template("mpl-2", "notice", _MOZILLA_NOTICE),
    *_build_gnu_templates("gpl-2", "General Public License", "2"),
    *_build_gnu_templates("gpl-3", "General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3", "Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3", "Affero General Public License", "3"),
    _build_creative_commons_template("cc0", "Zero"),
    _build_creative_commons_template("cc-by", "Attribution"),
    _build_creative_commons_template("cc-by-sa", "Attribution-ShareAlike"),
    _build_creative_commons_template("cc-by-nd", "Attribution-NoDerivatives"),
    _build_creative_commons_template("cc-by-nc", "Attribution-NonCommercial"),
    _build_creative_commons_template(
        "cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"
    ),
    _build_creative_commons_template(
        "cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
)
