"""Notice templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template.

    Licenses in the same ``family`` have similar wording and are competing matches for a passage.
    """

    license: str
    family: str
    text: str


# Common names and distinctive sentences from each license's standard notice. Licenses use their
# SPDX identifier where one exists.
NOTICES = (
    Template("MIT", "MIT", "under the MIT License"),
    Template("MIT", "MIT", "SPDX-License-Identifier: MIT"),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    Template("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache", "Apache License, Version 2.0, January 2004"),
    Template("Apache-2.0", "Apache", "SPDX-License-Identifier: Apache-2.0"),
    Template(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "MPL-2.0", "MPL", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    Template("GPL-2.0", "GNU", "GNU General Public License, version 2"),
    Template("GPL-3.0", "GNU", "GNU General Public License, version 3"),
    Template("LGPL-2.1", "GNU", "GNU Lesser General Public License, version 2.1"),
    Template("LGPL-3.0", "GNU", "GNU Lesser General Public License, version 3"),
    Template("AGPL-3.0", "GNU", "GNU Affero General Public License, version 3"),
    *(
        Template(
            name,
            "GNU",
            f"GNU {kind} Public License as published by the Free Software Foundation, either"
            f" version {version}",
        )
        for name, kind, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ),
    Template("CC0-1.0", "CC", "CC0 1.0 Universal"),
    Template("CC-BY-4.0", "CC", "CC BY 4.0"),
    Template("CC-BY-4.0", "CC", "Creative Commons Attribution 4.0"),
    Template("CC-BY-SA-4.0", "CC", "CC BY-SA 4.0"),
    Template("CC-BY-SA-4.0", "CC", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("CC-BY-NC-4.0", "CC", "CC BY-NC 4.0"),
    Template("CC-BY-NC-4.0", "CC", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("CC-BY-NC-SA-4.0", "CC", "CC BY-NC-SA 4.0"),
    Template("CC-BY-NC-ND-4.0", "CC", "CC BY-NC-ND 4.0"),
    Template("CC-BY-ND-4.0", "CC", "CC BY-ND 4.0"),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("All-Rights-Reserved", "Reserved", "All rights reserved"),
)
