"""Text templates for detecting license notices in documents."""

from typing import NamedTuple

# License categories, ordered from most to least restrictive.
CATEGORIES = ("reserved", "restricted", "copyleft", "permissive", "public_domain")


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A matching notice must contain the `anchor` phrase verbatim."""

    license: str
    category: str
    anchor: str
    text: str


# SPDX identifiers with their category and the aliases used in short notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "MIT License"),
    ("ISC", "permissive", "ISC License"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    (
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ),
    ("GPL-2.0", "copyleft", "GNU General Public License, version 2", "GPLv2"),
    ("GPL-3.0", "copyleft", "GNU General Public License, version 3", "GPLv3"),
    ("LGPL-2.1", "copyleft", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    ("AGPL-3.0", "copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    ("CC0-1.0", "public_domain", "CC0 1.0"),
)
# Creative Commons licenses: abbreviation, full name and category.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
# GNU licenses: identifier, plus the name and version used in the standard header.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
# Standard clauses that identify a license without naming it.
_GRANT_TEMPLATES = (
    LicenseTemplate(
        "All-rights-reserved", "reserved", "All rights reserved", "All rights reserved."
    ),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "released into the public domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)
# Terms and disclaimers that follow the grant clauses in the full license texts.
_MIT_TERMS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
    "is furnished to do so, subject to the following conditions: The above copyright notice and "
    "this permission notice shall be included in all copies or substantial portions of the "
    "Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL "
    "THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
    "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_NOTICES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce "
    "the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
    "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def standard_templates() -> tuple[LicenseTemplate, ...]:
    """Return templates for common notices, SPDX tags, headers and the full MIT, ISC and BSD texts."""
    cc_licenses = [
        (
            f"CC-{code}-{version}",
            category,
            f"CC {code} {version}",
            f"Creative Commons {full_name} {version}",
        )
        for code, full_name, category in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
    ]
    templates = [*_GRANT_TEMPLATES, *_build_full_text_templates()]
    for license_id, category, *names in (*_LICENSE_NAMES, *cc_licenses):
        tag = f"SPDX-License-Identifier: {license_id}"
        templates.append(LicenseTemplate(license_id, category, tag, tag))
        for name in names:
            article = "" if name.startswith("CC") else "the "
            templates.append(
                LicenseTemplate(
                    license_id, category, name, f"Licensed under {article}{name}"
                )
            )
    for license_id, name, version in _GNU_LICENSES:
        anchor = (
            f"GNU {name} Public License as published by the Free Software Foundation, "
            f"either version {version}"
        )
        text = (
            f"you can redistribute it and/or modify it under the terms of the {anchor}"
        )
        templates.append(
            LicenseTemplate(license_id, "copyleft", anchor, f"{text} of the License")
        )
    return tuple(templates)


def _build_full_text_templates() -> list[LicenseTemplate]:
    """Build full-text templates, plus a no-disclaimer variant where terms follow the grant."""
    grants = {grant.license: grant for grant in _GRANT_TEMPLATES}
    bsd_4_clause_terms = f" {_BSD_NOTICES} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}"
    license_parts = (
        ("MIT", grants["MIT"], _MIT_TERMS, _MIT_DISCLAIMER),
        ("ISC", grants["ISC"], "", _ISC_DISCLAIMER),
        ("BSD-2-Clause", grants["BSD"], f" {_BSD_NOTICES}", _BSD_DISCLAIMER),
        (
            "BSD-3-Clause",
            grants["BSD"],
            f" {_BSD_NOTICES} 3. {_BSD_ENDORSEMENT}",
            _BSD_DISCLAIMER,
        ),
        ("BSD-4-Clause", grants["BSD"], bsd_4_clause_terms, _BSD_DISCLAIMER),
    )
    return [
        grant._replace(license=license_id, text=grant.text + suffix)
        for license_id, grant, terms, disclaimer in license_parts
        for suffix in (f"{terms} {disclaimer}", terms)
        if suffix
    ]
