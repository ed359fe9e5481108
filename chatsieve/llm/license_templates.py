"""Notice templates for the licence scanner, as (label, text) pairs. Braces mark the required key phrases."""

# Phrases that identify a licence family regardless of context.
BASE_PHRASES = (
    ("cc-by", "{CC BY}"),
    ("gpl", "{General Public License}"),
    ("reserved", "{All rights reserved}"),
)

# Standard one-line notices for common licences, and distinctive sentences from their published texts.
NOTICES = (
    ("agpl", "under the terms of the {GNU Affero General Public License}"),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "apache-2.0",
        "obtain a copy of the License at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted}",
    ),
    (
        "cc-by-4.0",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    ("cc-by-4.0", "{CC BY 4.0}"),
    ("cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nd", "licensed under a {Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc0", "{CC0 1.0} Universal"),
    ("epl", "under the terms of the {Eclipse Public License}"),
    ("gfdl", "under the terms of the {GNU Free Documentation License}"),
    ("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    ("gpl-2.0", "{SPDX-License-Identifier: GPL-2.0}"),
    ("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    ("gpl-3.0", "{SPDX-License-Identifier: GPL-3.0}"),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee}",
    ),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    ("mit", "under the {MIT License}"),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this software",
    ),
    ("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
