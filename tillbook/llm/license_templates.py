"""Default templates for the license scanner: standard notices and short-form license references."""

import re
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    wording: str


# License categories, ordered from most to least restrictive.
CATEGORIES = (
    "reserved",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# Maps each license id (SPDX where available) to its category and aliases.
LICENSES = {
    "All-Rights-Reserved": ("reserved", ()),
    "Apache-2.0": (
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ),
    "MIT": ("permissive", ("MIT License",)),
    "ISC": ("permissive", ("ISC License",)),
    "BSD-2-Clause": ("permissive", ("BSD 2-Clause License",)),
    "BSD-3-Clause": ("permissive", ("BSD 3-Clause License",)),
    "MPL-2.0": (
        "copyleft",
        ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    ),
    "GPL-2.0": ("copyleft", ("GNU General Public License, version 2", "GNU GPL v2")),
    "GPL-3.0": ("copyleft", ("GNU General Public License, version 3", "GNU GPL v3")),
    "LGPL-3.0": (
        "copyleft",
        ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    ),
    "AGPL-3.0": (
        "copyleft",
        ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    ),
    "CC-BY-4.0": ("permissive", ("Creative Commons Attribution 4.0",)),
    "CC-BY-SA-4.0": ("copyleft", ("Creative Commons Attribution-ShareAlike 4.0",)),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        ("Creative Commons Attribution-NoDerivatives 4.0",),
    ),
    "CC-BY-NC-4.0": (
        "noncommercial",
        ("Creative Commons Attribution-NonCommercial 4.0",),
    ),
    "CC-BY-NC-SA-4.0": (
        "noncommercial",
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0",),
    ),
    "CC-BY-NC-ND-4.0": (
        "noncommercial",
        ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",),
    ),
    "CC0-1.0": ("public_domain", ("CC0 1.0 Universal",)),
    "Unlicense": ("public_domain", ()),
}

# Opening text of the standard notice that each license prescribes.
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
NOTICES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": GNU_NOTICE.format("General", 2),
    "GPL-3.0": GNU_NOTICE.format("General", 3),
    "LGPL-3.0": GNU_NOTICE.format("Lesser General", 3),
    "AGPL-3.0": GNU_NOTICE.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# These ids have other meanings (e.g. a web server or a university), so they need a qualifier such as "License".
AMBIGUOUS_IDS = frozenset({"Apache-2.0", "MIT", "ISC", "Unlicense"})
# Names that identify a license without further context, e.g. in an image credit.
BARE_NAMES = {
    name: aliases if name in AMBIGUOUS_IDS else (name, *aliases)
    for name, (_, aliases) in LICENSES.items()
}

# Lowercase keywords whose surrounding text becomes a candidate block. A space matches any word separator.
NAME_CUES = {
    " ".join(re.findall(r"\w+", name.lower())[:2])
    for names in BARE_NAMES.values()
    for name in names
}
CUES = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "public domain",
    "under ",
    "redistribut",
    *sorted(NAME_CUES),
)

# Words that change which license terms apply. A match that adds or omits one is rejected.
DECISIVE_WORDS = frozenset(
    "not no neither without non noncommercial noderivatives sharealike nc nd sa lesser affero library "
    "apache mit isc bsd mpl mozilla gnu gpl lgpl agpl cc cc0 unlicense".split()
)


def default_templates() -> list[Template]:
    templates = [Template(*notice) for notice in NOTICES.items()]
    for name, (_, aliases) in LICENSES.items():
        templates.append(Template(name, f"SPDX-License-Identifier: {name}"))
        templates += [
            Template(name, text) for text in (f"License: {name}", *BARE_NAMES[name])
        ]
        if "-" in name:
            templates.append(Template(name, f"under {name}"))
        for prefix in ("under the", "under the terms of the"):
            templates += [Template(name, f"{prefix} {alias}") for alias in aliases]
    return templates
