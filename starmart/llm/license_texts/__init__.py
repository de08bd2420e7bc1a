"""Texts and notices of the common licences, by licence, version and form.

Long texts lie beside this file, one per licence, as their authors publish them.
Words in braces tell a notice from those of other licences and versions.
"""

from __future__ import annotations

from importlib.resources import files

_AS_IS = """"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
    BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_BY = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"

TEXTS = {
    "mit text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    "bsd-2-clause text": f"{_BSD_2} {_BSD_BY} {_AS_IS}",
    "bsd-3-clause text": f"""{_BSD_2} 3. {{Neither the name}} of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.
        {_BSD_BY} {_AS_IS}""",
    "isc text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    "apache-2.0 notice": """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "mpl-2.0 notice": """This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc0-1.0 notice": """To the extent possible under law, the author has {waived all copyright} and related or neighboring rights to
        this work.""",
}

# The Affero licence is the GPL's text but for its name, parts of the preamble and this section.
_AFFERO = """13. Remote Network Interaction; Use with the GNU General Public License.
    Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
    offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
    opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
    network server at no charge, through some standard or customary means of facilitating copying of software. This
    Corresponding Source shall include the Corresponding Source for any work covered by version 3 of the GNU General Public
    License that is incorporated pursuant to the following paragraph. Notwithstanding any other provision of this License,
    you have permission to link or combine any covered work with a work licensed under version 3 of the GNU General Public
    License into a single combined work, and to convey the resulting work. The terms of this License will continue to apply
    to the part which is the covered work, but the work with which it is combined will remain governed by version 3 of the
    GNU General Public License.
    """

_GNU = {"gpl": ("General", ("1", "2", "3")), "lgpl": ("Lesser General", ("2.1", "3")), "agpl": ("Affero General", ("3",))}
_CC = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_NAMED = {
    "mit": ("MIT",), "isc": ("ISC",), "bsd": ("BSD",), "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
}


def _notices() -> dict[str, str]:
    found = {}
    for license, names in _NAMED.items():
        for n, name in enumerate(names):
            found[f"{license} short{n or ''}"] = f"Released under the {{{name} License}}."
    found["apache-2.0 short"] = "Licensed under the {Apache License, Version 2.0}."
    found["apache-2.0 short1"] = "Licensed under the {Apache License 2.0}."
    found["mpl-2.0 short"] = "Licensed under the {Mozilla Public License, version 2.0}."
    found["mpl-2.0 short1"] = "Licensed under the {Mozilla Public License 2.0}."
    found["cc0-1.0 short"] = "Licensed under {CC0 1.0}."
    for license, (name, versions) in _GNU.items():
        for version in versions:
            full = version if "." in version else f"{version}.0"
            found[f"{license}-{full} short"] = f"This work is licensed under the {{GNU {name} Public License, version {version}}}."
            found[f"{license}-{full} short1"] = f"Licensed under the {{GNU {name} Public License v{version}}}."
            found[f"{license}-{full} short2"] = f"Licensed under the {{{license}v{version}}}."
            found[f"{license}-{full} short3"] = f"Licensed under the {{{license}-{full}}}."
            found[f"{license}-{full} notice"] = f"""This program is free software: you can redistribute it and/or modify it under the terms
                of the {{GNU {name} Public License}} as published by the Free Software Foundation, either {{version {version}}} of the
                License, or (at your option) any later version. This program is distributed in the hope that it will be useful,
                but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
                PURPOSE. See the GNU {name} Public License for more details."""
    for license, name in _CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"cc-{license}-{version} short"] = f"Licensed under {{CC {license} {version}}}."
            found[f"cc-{license}-{version} notice"] = f"This work is licensed under a {{Creative Commons {name} {version}}} International License."
    licenses = {n.split(" ")[0] for n in found} - {"bsd"}
    return found | {f"{x} tag": f"{{SPDX-License-Identifier: {x}}}" for x in licenses}


def load() -> dict[str, str]:
    """All texts and notices by name: licence, version and form."""
    long = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__name__).iterdir() if f.name.endswith(".txt")}
    gpl = long["gpl-3.0"]
    begin, end = gpl.index("  13. Use with the GNU Affero"), gpl.index("  14. Revised Versions")
    long["agpl-3.0"] = gpl[:begin].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General") + _AFFERO + gpl[end:]
    return TEXTS | _notices() | {f"{name} text": text.replace("{", "(").replace("}", ")") for name, text in long.items()}
