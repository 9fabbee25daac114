"""Names and standard notices of common public licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to search for, and the minimum fraction of its words that must match."""

    label: str
    name: str
    text: str
    min_score: float


def phrase(label: str, text: str) -> Template:
    """Create an exact-match template whose words must all appear consecutively."""
    return Template(label, text, text, 1.0)


def notice(label: str, name: str, text: str) -> Template:
    """Create a fuzzy-match template that tolerates some inserted, substituted or deleted words."""
    return Template(label, name, text, 0.6)


BASE_PHRASES = (
    phrase("mit", "mit license"),
    phrase("apache", "apache license"),
    phrase("gpl", "general public license"),
)

OTHER_PHRASES = (
    phrase("agpl", "affero general public license"),
    phrase("lgpl", "lesser general public license"),
    phrase("gfdl", "gnu free documentation license"),
    phrase("mpl", "mozilla public license"),
    phrase("epl", "eclipse public license"),
    phrase("bsd", "bsd license"),
    phrase("bsd", "bsd 2 clause"),
    phrase("bsd", "bsd 3 clause"),
    phrase("isc", "isc license"),
    phrase("mit", "spdx license identifier mit"),
    phrase("apache", "spdx license identifier apache"),
    phrase("gpl", "spdx license identifier gpl"),
    phrase("cc0", "cc0 1 0"),
    phrase("cc-by", "cc by 3 0"),
    phrase("cc-by", "cc by 4 0"),
    phrase("cc-by", "creative commons attribution"),
    phrase("cc-by-nc", "cc by nc"),
    phrase("cc-by-nc", "attribution noncommercial"),
    phrase("cc-by-nd", "cc by nd"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by-sa", "attribution sharealike"),
    phrase("proprietary", "all rights reserved"),
)

NOTICES = (
    notice(
        "mit",
        "mit grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    notice(
        "apache",
        "apache header",
        """Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ),
    notice(
        "gpl",
        "gpl header",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    notice(
        "bsd",
        "bsd conditions",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    notice(
        "isc",
        "isc grant",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    notice(
        "mpl",
        "mpl header",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    notice(
        "unlicense",
        "unlicense dedication",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
