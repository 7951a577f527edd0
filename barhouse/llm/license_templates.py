"""Templates for common licenses and notices, as published for reuse by the license stewards."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product
from string import punctuation, whitespace
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a `license`. A match needs all `required` words, regardless of coverage."""

    license: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular
purpose and noninfringement. In no event shall the {parties} be liable for any claim, damages or
other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network (if
your version supports such interaction) an opportunity to receive the Corresponding Source of your
version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software. This Corresponding Source
shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
License that is incorporated pursuant to the following paragraph. Notwithstanding any other
provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to
convey the resulting work. The terms of this License will continue to apply to the part which is the
covered work, but the work with which it is combined will remain governed by version 3 of the GNU
General Public License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of
this software dedicate any and all copyright interest in the software to the public domain. We make
this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law."""

_ARTISTIC = """The intent of this document is to state the conditions under which a Package may be
copied, such that the Copyright Holder maintains some semblance of artistic control over the
development of the package"""

_GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of
the GNU Free Documentation License, Version {version}"""

# Each GNU license with the kind, version and date that appear in its title.
_GNU_LICENSE_VERSIONS = (
    ("GPL-1.0", "", "1", "February 1989"),
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library", "2", "June 1991"),
    ("LGPL-2.0", "Lesser", "2", "June 1991"),
    ("LGPL-2.1", "Lesser", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero", "3", "19 November 2007"),
)
_GNU_NOTICE = "licensed under the GNU {kind} General Public License, version {version}"
_GNU_TITLE = "GNU {kind} General Public License, Version {version}, {date}"

_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
# Spelling variants of each condition. Missing one would make a license look too permissive.
_CC_TERMS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
}
_CC_EDITIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# Start and end markers of the terms section for each license in `license_texts`.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_TERMS_DELIMITERS = {
    "Apache-2.0": ("1. Definitions", _END_OF_TERMS),
    "Artistic-1.0": ("Definitions:", "The End"),
    "CC0-1.0": ("1. Copyright and Related Rights", None),
    "GFDL-1.2": ("1. APPLICABILITY", "ADDENDUM:"),
    "GFDL-1.3": ("1. APPLICABILITY", "ADDENDUM:"),
    "GPL-1.0": ("0. This License", _END_OF_TERMS),
    "GPL-2.0": ("0. This License", _END_OF_TERMS),
    "GPL-3.0": ("0. Definitions", _END_OF_TERMS),
    "LGPL-2.0": ("0. This License", _END_OF_TERMS),
    "LGPL-2.1": ("0. This License", _END_OF_TERMS),
    "LGPL-3.0": ("0. Additional Definitions", None),
    "MPL-1.1": ("1. Definitions", "EXHIBIT A -"),
    "MPL-2.0": ("1. Definitions", "Exhibit A -"),
}
# The full AGPL text would match most of the GPL, but lacks this word from the GPL preamble.
_FULL_TEXT_REQUIRED_WORDS = {"GPL-3.0": "manufacturer"}


def _extract_passage(text: str, opening: str = "", following: str | None = None) -> str:
    end = text.index(following) if following else None
    return text[text.index(opening) : end].strip(punctuation + whitespace)


def _build_full_text_templates() -> Iterator[Template]:
    """Yield full-text templates, plus variants of long licenses without preamble or appendix."""
    disclaimer = _MIT_DISCLAIMER.format(parties="authors or copyright holders")
    yield Template("MIT", f"{_MIT} {disclaimer}")
    yield Template("ISC", f"{_ISC} {_ISC_DISCLAIMER}")
    yield Template("BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}")
    yield Template(
        "BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}", "endorse"
    )
    disclaimer = _MIT_DISCLAIMER.format(parties="authors")
    yield Template("Unlicense", f"{_UNLICENSE} {_UNLICENSE_DEDICATION} {disclaimer}")
    for name, delimiters in _TERMS_DELIMITERS.items():
        text = (files(__package__) / "license_texts" / f"{name}.txt").read_text("utf-8")
        terms = _extract_passage(text, *delimiters)
        yield Template(
            name, _extract_passage(text), _FULL_TEXT_REQUIRED_WORDS.get(name, "")
        )
        yield Template(name, terms)
        if name == "GPL-3.0":
            yield Template("AGPL-3.0", _build_affero_terms(terms))


def _build_affero_terms(gpl_terms: str) -> str:
    """Derive the AGPL terms from the GPL terms by replacing the license name and section 13."""
    terms = gpl_terms.replace("GNU General", "GNU Affero General")
    before = _extract_passage(terms, following="13. Use with")
    after = _extract_passage(terms, "14. Revised")
    return f"{before}. {_AFFERO_SECTION} {after}"


def _build_gnu_templates() -> Iterator[Template]:
    """Yield GNU templates that require "under" or the year, so a bare mention does not match."""
    for name, kind, version, date in _GNU_LICENSE_VERSIONS:
        for format_string, required_word in (
            (_GNU, "under"),
            (_GNU_NOTICE, "under"),
            (_GNU_TITLE, date[-4:]),
        ):
            text = format_string.format(kind=kind, version=version, date=date)
            yield Template(name, text, f"GNU {kind} {version} {required_word}")


def _build_cc_templates() -> Iterator[Template]:
    for code, (version, edition) in product(_CC_CODES, _CC_EDITIONS.items()):
        name = f"CC-{code}-{version}"
        yield Template(
            name, f"Licensed under CC {code} {version}", f"CC {code} {version}"
        )
        for title in map(
            "-".join, product(*(_CC_TERMS[term] for term in code.split("-")))
        ):
            notice = (
                f"licensed under a Creative Commons {title} {version} {edition} License"
            )
            yield Template(name, notice, f"Commons {title} {version}")


_BASE_TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "Released under the MIT License", "MIT"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    Template(
        "Apache-2.0", "Apache License, Version 2.0, January 2004", "Apache 2 2004"
    ),
    Template(
        "MPL-1.1", "is subject to the Mozilla Public License Version 1.1", "Mozilla 1"
    ),
    Template("MPL-2.0", _MPL, "Mozilla"),
    Template("Artistic-1.0", _ARTISTIC, "artistic"),
    Template("Unlicense", _UNLICENSE),
    *_build_gnu_templates(),
    *(
        Template(
            f"GFDL-{version}",
            _GFDL.format(version=version),
            f"GNU Documentation {version}",
        )
        for version in ("1.2", "1.3")
    ),
    *_build_cc_templates(),
    Template("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    Template("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "CC0"),
)

TEMPLATES = (
    *_BASE_TEMPLATES,
    *_build_full_text_templates(),
    *(
        Template(name, f"SPDX-License-Identifier: {name}", f"SPDX {name}")
        for name in dict.fromkeys(template.license for template in _BASE_TEMPLATES)
    ),
    Template("All-Rights-Reserved", "All rights reserved", "reserved rights all"),
)
