"""Known licence texts: short notices, and complete texts.

Brief licences stand here and long ones in the folder ``texts``. AGPL-3.0,
CC-BY-NC-4.0 and CC-BY-ND-4.0 are known by their notices only.
"""

from importlib.resources import files

#: Names by which notices call a licence.
NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"),
}

#: Sentences that such names stand in.
NOTICES = (
    "{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "This work is licensed under {}", "This work is licensed under the {}", "This work is licensed under a {}",
    "This project is licensed under the {}", "This software is released under the {}", "Distributed under the {}",
    "SPDX-License-Identifier: {}",
)

DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

#: Complete texts, without their titles and copyright lines.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""" + DISCLAIMER,
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + DISCLAIMER,
}

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{}Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
{}Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE {} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""
#: Whom the disclaimer names, and whom the third condition.
BSD_HOLDERS = (
    ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER", "the copyright holder"), ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER", "the copyright holder"),
    ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS", "the copyright holder"), ("REGENTS", "REGENTS", "the University"),
)

#: Titles besides the names above.
TITLES = {"0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"), "ISC": ("ISC License (ISC)",)}

#: Long licences: where a copy may start besides the title, and where it may end besides the last line.
LONG_TEXTS = {
    "Apache-2.0": (("TERMS AND CONDITIONS FOR USE", "1. Definitions"), ("END OF TERMS AND CONDITIONS", "APPENDIX: How to apply")),
    "GPL-2.0": (("Preamble",), ("END OF TERMS AND CONDITIONS", "How to Apply These Terms")),
    "GPL-3.0": (("Preamble",), ("END OF TERMS AND CONDITIONS", "How to Apply These Terms")),
    "LGPL-3.0": (("This version of the GNU Lesser",), ()),
    "MPL-2.0": (("1. Definitions",), ("Exhibit A - ", "Exhibit B - ")),
    "CC0-1.0": (("CC0 1.0 Universal", "Statement of Purpose"), ()),
    "CC-BY-4.0": (("Creative Commons Attribution 4.0 International Public", "By exercising the Licensed Rights"), ("Creative Commons is not a party",)),
    "CC-BY-SA-4.0": (("Creative Commons Attribution-ShareAlike 4.0 International Public", "By exercising the Licensed Rights"), ("Creative Commons is not a party",)),
}


def long_text(spdx: str) -> str:
    """The complete text of a licence in ``LONG_TEXTS``."""
    return files(__package__).joinpath("texts", f"{spdx}.txt").read_text("utf-8")


def complete_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of every complete text, with and without its titles."""
    brief = list(TEXTS.items())
    for first, second, third in (("1. ", "2. ", "3. "), ("", "", "")):
        for holders, holder, name in BSD_HOLDERS:
            conditions, disclaimer = BSD_CONDITIONS.format(first, second), BSD_DISCLAIMER.format(holders, holder)
            brief += [("BSD-2-Clause", conditions + disclaimer), ("BSD-3-Clause", conditions + BSD_ENDORSEMENT.format(third, name) + disclaimer)]
    titles = {spdx: (*NAMES.get(spdx, ()), *TITLES.get(spdx, ())) for spdx, _ in brief}
    found = [(spdx, f"{title}\n\n{text}") for spdx, text in brief for name in titles[spdx] for title in (name, f"The {name}")]
    for spdx, (starts, ends) in LONG_TEXTS.items():
        text = long_text(spdx)
        found += [(spdx, text[a:b]) for a in (0, *map(text.index, starts)) for b in (len(text), *map(text.index, ends))]
    return brief + found
