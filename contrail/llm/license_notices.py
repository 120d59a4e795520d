"""Templates for common license notices: standard headers, one-line notices and SPDX tags.

Braces mark the required phrases that distinguish a license from similar ones.
"""

import re

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the %s Public"
    " License as published by the Free Software Foundation, either {version %s of} the License, or"
    " (at your option) any later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer. 2."
    " Redistributions in {binary form must reproduce} the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_THIRD_BSD_CLAUSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " {endorse or promote} products derived from this software without specific prior written"
    " permission."
)


def _build_gnu_templates(name: str, version: str) -> tuple[str, ...]:
    name = f"{{{name}}}"
    return _GNU_GRANT % (name, version), f"{name} Public License, {{version {version}}}"


def _build_bsd_templates(clause_count: int, clauses: str) -> tuple[str, ...]:
    unnumbered_clauses = re.sub(r" \d\.", "", clauses)
    return f"under the BSD {clause_count}-Clause License", clauses, unnumbered_clauses


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"under CC {code} 4.0",
        f"Creative Commons {{{name} 4.0}} International License",
    )


# Keyed by SPDX identifier.
_LICENSE_TEMPLATES = {
    "AGPL-3.0": (
        *_build_gnu_templates("GNU Affero General", "3"),
        "under the terms of the {GNU Affero General} Public License",
        "licensed under the {GNU Affero General} Public License",
    ),
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this'
        " file except in compliance with the License. You may obtain a copy of the License at",
        "licenses this file to you under the {Apache License, Version 2.0}",
    ),
    "BSD-2-Clause": _build_bsd_templates(2, _BSD_CLAUSES),
    "BSD-3-Clause": _build_bsd_templates(3, _BSD_CLAUSES + _THIRD_BSD_CLAUSE),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "GPL-2.0": _build_gnu_templates("GNU General", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LGPL-2.0": _build_gnu_templates("GNU Library General", "2"),
    "LGPL-2.1": _build_gnu_templates("GNU Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General", "3"),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, {v. 2.0}",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

NOTICES: dict[str, tuple[str, ...]] = {
    name: (*templates, f"SPDX-License-Identifier: {name}")
    for name, templates in _LICENSE_TEMPLATES.items()
} | {"LicenseRef-All-Rights-Reserved": ("All rights reserved",)}
