"""Notice templates for the licence scanner. Double braces mark the key phrases required for a match."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence label and one variant of its notice text."""

    label: str
    notice: str


# Standard short-form mentions of three common licences.
MENTIONS = (
    LicenseTemplate("mit", "{{under the MIT License}}"),
    LicenseTemplate("apache-2", "{{Apache License, Version 2}}"),
    LicenseTemplate("cc-by-nc", "{{CC BY-NC}}"),
)

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {{GNU %s Public License}} "
    "as published by the Free Software Foundation, {{either version %s}} of the License"
)
# Name and version substituted into each GNU licence's notices.
_GNU_LICENSES = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
# Identifiers from the SPDX licence list.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "cc0": "CC0-1.0",
    "epl-2": "EPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

TEMPLATES = (
    *MENTIONS,
    LicenseTemplate(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to {{deal in the Software without restriction}}',
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.{{apache.org/licenses/LICENSE-2.0}}",
    ),
    LicenseTemplate(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, "
        "{{are permitted provided that}} the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee is hereby granted}}",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}",
    ),
    LicenseTemplate("mpl-2", "{{Mozilla Public License Version 2.0}}"),
    LicenseTemplate(
        "epl-2", "made available under the terms of the {{Eclipse Public License 2.0}}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
    LicenseTemplate("cc0", "{{CC0 1.0}} Universal"),
    LicenseTemplate("cc-by", "{{CC BY 4.0}}"),
    LicenseTemplate(
        "cc-by", "{{Creative Commons Attribution 4.0}} International License"
    ),
    LicenseTemplate("cc-by-sa", "{{CC BY-SA}}"),
    LicenseTemplate("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    LicenseTemplate("cc-by-nd", "{{CC BY-ND}}"),
    LicenseTemplate("cc-by-nd", "{{Creative Commons Attribution-NoDerivatives}}"),
    LicenseTemplate("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    LicenseTemplate("all-rights-reserved", "{{All rights reserved}}"),
    *(
        LicenseTemplate(label, _GNU_NOTICE % terms)
        for label, terms in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, "{{GNU %s Public License, version %s}}" % terms)
        for label, terms in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, "{{SPDX-License-Identifier: %s}}" % spdx_id)
        for label, spdx_id in _SPDX_IDENTIFIERS.items()
    ),
)
