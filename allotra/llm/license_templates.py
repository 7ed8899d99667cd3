"""Notice templates for detecting common licenses."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """Notice text that identifies a license. A license may have several templates.

    Related licenses differ in only a few words of a long notice. ``required`` is the phrase that
    distinguishes them, which a matching document must contain word for word.
    """

    license: str
    text: str
    required: str = ""


# SPDX identifiers, with the short notices and opening grant clauses that the licenses prescribe.
_SHORT_NOTICES = (
    Template("AGPL-3.0", "Affero General Public License, version 3"),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    Template("CC-BY-4.0", "CC BY 4.0"),
    Template("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    Template("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    Template("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    Template("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    Template("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    Template("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template("GPL-2.0", "GNU General Public License, version 2"),
    Template("GPL-3.0", "GNU General Public License, version 3"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    Template("LGPL-2.1", "Lesser General Public License, version 2.1", "version 2.1"),
    Template("LGPL-3.0", "Lesser General Public License, version 3"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    Template("MIT", "under the MIT License"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("MPL-2.0", "Mozilla Public License, v. 2.0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Grants and conditions only. Warranty disclaimers are similar across licenses and often omitted.
_STANDARD_NOTICES = (
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache",
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        "to endorse or promote products",
    ),
    Template(
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related "
        "and neighboring rights to this software to the public domain worldwide.",
    ),
    Template(
        "CC0-1.0", "has waived all copyright and related or neighboring rights to"
    ),
    Template("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        "with or without fee",
    ),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
        "2.0",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
)

_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def _build_verbatim_template(license_id: str, text: str) -> Template:
    return Template(license_id, text, text)


def _generate_gnu_notices() -> Iterator[Template]:
    publisher_clause = "as published by the Free Software Foundation"
    for license_id, name, version in _GNU_LICENSES:
        grant = f"{name} {publisher_clause}, either version {version}"
        yield Template(
            license_id,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {grant} of the License, or (at your option) any later version.",
            grant,
        )
        yield _build_verbatim_template(license_id, grant)
        yield _build_verbatim_template(
            license_id, f"{name} {publisher_clause}, version {version}"
        )
        yield _build_verbatim_template(
            license_id,
            f"{license_id.split('-')[0]} {publisher_clause}, either version {version}",
        )


def _generate_creative_commons_notices() -> Iterator[Template]:
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        license_id = f"CC-{code}-4.0"
        name = f"Creative Commons {terms}"
        url = f"creativecommons.org/licenses/{code.lower()}/4.0"
        yield Template(
            license_id,
            f"This work is licensed under the {name} 4.0 International License. To view a copy of "
            f"this license, visit https://{url}/",
            f"{name} 4.0",
        )
        yield _build_verbatim_template(license_id, f"{name} License 4.0")
        yield _build_verbatim_template(license_id, f"{terms} 4.0 International")
        yield _build_verbatim_template(license_id, url)


def _generate_spdx_templates(notices: Iterable[Template]) -> Iterator[Template]:
    for license_id in sorted({notice.license for notice in notices}):
        yield _build_verbatim_template(
            license_id, f"SPDX-License-Identifier: {license_id}"
        )


_NOTICES = (
    *_SHORT_NOTICES,
    *_STANDARD_NOTICES,
    *_generate_gnu_notices(),
    *_generate_creative_commons_notices(),
)
TEMPLATES = (*_NOTICES, *_generate_spdx_templates(_NOTICES))
