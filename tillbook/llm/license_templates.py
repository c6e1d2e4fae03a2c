"""License notice templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# Creative Commons licenses: abbreviation mapped to full name.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses: SPDX identifier, name and version.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Short notices and the opening words of standard headers, by SPDX identifier where there is one.
TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("MIT", "Licensed under the MIT License."),
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", text)
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
        for text in (
            f"Licensed under CC {terms} 4.0.",
            f"Creative Commons {name} 4.0 International License",
        )
    ),
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, name, version in _GNU_LICENSES
        for text in (
            f"Licensed under the GNU {name}, version {version}.",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License",
        )
    ),
)
