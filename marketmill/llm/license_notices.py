"""Reference notice texts used to detect public licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A notice that identifies licence ``label`` when at least ``percent`` of its words match."""

    label: str
    wording: str
    percent: int = 100


# The three most common licence mentions.
BASE_NOTICES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
)

# Licence names can differ by a single word, so all words must match.
NAME_NOTICES = (
    LicenseNotice("gpl-2", "GNU General Public License, version 2"),
    LicenseNotice("gpl-3", "GNU General Public License, version 3"),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice("cc0", "CC0 1.0 Universal"),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
)

# Grant clauses of the standard licence texts. Often reflowed or reworded, so partial matches count.
GRANT_NOTICES = (
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        75,
    ),
    LicenseNotice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        85,
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        75,
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        75,
    ),
    LicenseNotice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        80,
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        75,
    ),
)

NOTICES = BASE_NOTICES + NAME_NOTICES + GRANT_NOTICES
