"""License names and standard notices used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the license ``label``. Matching ignores case and punctuation."""

    label: str
    text: str


# Every occurrence of these three names is reported separately from all other matches.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Other names, abbreviations and SPDX tags, which must match word for word.
_NAMES = {
    "agpl": (
        "Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": ("Apache Software License", "SPDX-License-Identifier: Apache"),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": ("CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "epl": ("Eclipse Public License", "SPDX-License-Identifier: EPL"),
    "gfdl": ("GNU Free Documentation License",),
    "gpl": ("GNU GPL", "General Public Licence", "SPDX-License-Identifier: GPL"),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "lgpl": (
        "Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "mit": ("MIT Licence", "SPDX-License-Identifier: MIT"),
    "mpl": ("Mozilla Public License", "SPDX-License-Identifier: MPL"),
}

# Grant clauses from the standard license notices, fuzzy-matched to tolerate small edits.
_NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *(
        LicenseTemplate(label, name)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(LicenseTemplate(label, notice) for label, notice in _NOTICES.items()),
)
