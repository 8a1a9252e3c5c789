"""Notices by which common licences are declared, as (licence, text), and the words that tell licences apart.

The texts are those that the licences' own publishers give for the purpose, and the one-line forms in wide use.
A notice that names no version has a licence without one, such as GPL.
"""

# A notice is only that of a licence if it has all the names that the licence's own notice has.
NAMES = frozenset("mit apache gpl mozilla mpl eclipse epl bsd isc cc creative cc0 boost bsl unlicense zlib".split())

# Words and pairs of words that turn the name of a licence into that of another, with what they stand for.
QUALIFIERS = {
    "lesser": "lesser",
    "lgpl": "lesser",
    "gnu library": "library",
    "affero": "affero",
    "agpl": "affero",
    "nc": "nc",
    "noncommercial": "nc",
    "non commercial": "nc",
    "nd": "nd",
    "noderivatives": "nd",
    "noderivs": "nd",
    "no derivatives": "nd",
    "no derivative": "nd",
    "no derivs": "nd",
    "sa": "sa",
    "sharealike": "sa",
    "share alike": "sa",
}

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        "General Public License for more details.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

_GNU_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version. This "
    "{work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_GNU = [
    ("GPL", "GNU General Public License", "program", ["2", "3"]),
    ("LGPL", "GNU Library General Public License", "library", ["2"]),
    ("LGPL", "GNU Lesser General Public License", "library", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", "program", ["3"]),
]
for _short, _name, _work, _versions in _GNU:
    NOTICES += [(_short, f"Licensed under the {_name}."), (_short, f"Licensed under the {_short}."), (_short, f"Licensed under the GNU {_short}.")]
    for _version in _versions:
        _licence = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES += [
            (_licence, f"Licensed under the {_name}, version {_version}."),
            (_licence, f"Licensed under version {_version} of the {_name}."),
            (_licence, f"Licensed under the {_short} version {_version}."),
            (_licence, f"Licensed under the GNU {_short} v{_version}."),
            (_licence, f"Licensed under the {_short}v{_version}."),
            (_licence, f"SPDX-License-Identifier: {_licence}"),
        ]
        if _licence != "GPL-3.0":
            NOTICES.append((_licence, _GNU_HEADER.format(work=_work, name=_name, version=_version)))

_CC = {
    "BY": ("Attribution", ""),
    "BY-SA": ("Attribution-ShareAlike", ""),
    "BY-NC": ("Attribution-NonCommercial", ""),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", ""),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}
for _short, (_name, _older) in _CC.items():
    NOTICES.append((f"CC-{_short}", f"Licensed under CC {_short}."))
    NOTICES.append((f"CC-{_short}", f"Licensed under a Creative Commons {_name} License."))
    for _version, _scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _licence = f"CC-{_short}-{_version}"
        _full = _name if _version == "4.0" else _older or _name
        NOTICES += [
            (_licence, f"Licensed under CC {_short} {_version}."),
            (_licence, f"Licensed under Creative Commons {_full} {_version}."),
            (_licence, f"This work is licensed under a Creative Commons {_full} {_version} {_scope} License."),
            (_licence, f"SPDX-License-Identifier: {_licence}"),
        ]

for _short, _name, _versions in (
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
):
    NOTICES.append((_short, f"Licensed under the {_name}."))
    for _version in _versions:
        _licence = f"{_short}-{_version}"
        NOTICES += [
            (_licence, f"Licensed under the {_name}, Version {_version}."),
            (_licence, f"Licensed under the {_name} {_version}."),
            (_licence, f"Licensed under {_short} {_version}."),
            (_licence, f"SPDX-License-Identifier: {_licence}"),
        ]

NOTICES += [
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("ISC", "Licensed under the ISC License."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        'materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS '
        'IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF '
        "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "SPDX-License-Identifier: BSL-1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
    ("Zlib", "Licensed under the zlib License."),
    ("Zlib", "SPDX-License-Identifier: Zlib"),
]

# Some texts are in the first list and also among the forms made here.
NOTICES = list({text.lower().rstrip("."): (licence, text) for licence, text in NOTICES}.values())
