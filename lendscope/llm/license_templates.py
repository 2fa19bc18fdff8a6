"""Grant and notice templates for common public licences, keyed by SPDX identifier."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text for a licence. A licence may have several templates."""

    license: str
    text: str


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version."
)

# Licence grant paragraphs and standard file headers.
GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."
    ),
}
# One-line notices that name a licence or state that none is granted.
MENTIONS = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("the ISC License",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
}
# The GNU licences: short name, full name and versions.
GNU_FAMILY = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
)
# The Creative Commons terms, the licences that combine them, and their versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_FAMILY = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = ("3.0", "4.0")


def build_standard_templates() -> list[Template]:
    """Build templates for the grants, the one-line notices and each licence's SPDX tag."""
    templates = [Template(spdx_id, text) for spdx_id, text in GRANTS.items()]
    templates += [
        Template(spdx_id, text) for spdx_id, texts in MENTIONS.items() for text in texts
    ]
    for short_name, full_name, versions in GNU_FAMILY:
        for version in versions:
            notice = _GNU_NOTICE.format(name=full_name, version=version)
            variants = (
                notice,
                f"{full_name}, version {version}",
                f"{full_name} v{version}",
            )
            templates += [
                Template(f"{short_name}-{float(version)}", text) for text in variants
            ]
    for code in CC_FAMILY:
        expanded_terms = "-".join(CC_TERMS[term] for term in code.split("-"))
        for version in CC_VERSIONS:
            variants = (
                f"CC {code} {version}",
                f"Creative Commons {expanded_terms} {version}",
            )
            templates += [Template(f"CC-{code}-{version}", text) for text in variants]
    spdx_ids = sorted({template.license for template in templates})
    return templates + [
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
    ]
