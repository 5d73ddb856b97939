"""Licence texts and the notices that their licences ask for, by SPDX identifier.

Words in double square brackets tell a licence from its siblings: they stand in
this order, with nothing between them, wherever the licence is named. Full texts
lie in licence_texts.
"""

from importlib.resources import files

GNU = {
    "GPL": ("GNU General Public License", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
TELLING = {
    "0BSD": "fee is hereby granted.\n\nTHE SOFTWARE",
    "Apache-2.0": "Version 2.0",
    "BSD-3-Clause": "endorse or promote products",
    "GPL-1.0": "Version 1",
    "GPL-2.0": "Version 2",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "ISC": "provided that the above",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE",
    "MPL-1.1": "Version 1.1",
    "MPL-2.0": "Version 2.0",
}
SHORT = {
    "Apache-2.0": (
        "Licensed under the [[Apache License, Version 2.0]].",
        "Licensed under the [[Apache License, Version 2.0]] (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the [[Apache License, Version 2.0]] (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the [[MIT License]].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "ISC": ("Released under the [[ISC License]].",),
    "BSD-2-Clause": ("Released under the [[BSD 2-Clause]] License.",),
    "BSD-3-Clause": ("Released under the [[BSD 3-Clause]] License.",),
    # The opening sentence alone leaves open which of them it begins.
    "BSD-2-Clause OR BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the [[Mozilla Public License Version 1.1]] (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    # Without a version, any that was ever published may be chosen.
    "GPL-1.0-or-later": ("This work is licensed under the [[GNU General Public License]].",),
}


def gnu_notices(name: str, version: str) -> list[str]:
    """The notices of one version of a GNU licence."""
    grant = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    later = f"{grant} [[{name}]] as published by the Free Software Foundation, either [[version {version}]] of the License, or (at your option) any later version."
    rest = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
            "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
            f"{name} for more details. You should have received a copy of the {name} along with this program.")
    numbers = {version, version if "." in version else f"{version}.0"}
    spelt = sorted(f"{v}{n}" for n in numbers for v in ("version ", "v"))
    return [later, f"{later} {rest}", f"{grant} [[{name} version {version}]] as published by the Free Software Foundation.",
            *(f"This work is licensed under the [[{name}, {v}]]." for v in spelt)]


def all_notices() -> dict[str, tuple[str, ...]]:
    found = {name: list(texts) for name, texts in SHORT.items()}
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("ledgerflow.llm").joinpath("licence_texts").iterdir()}
    for name, text in full.items():
        if name in TELLING and TELLING[name] not in text:
            raise ValueError(f"{name}: its text lacks the words that tell it from others")
        found.setdefault(name, []).append(text.replace(TELLING[name], f"[[{TELLING[name]}]]", 1) if name in TELLING else text)
    # The terms of these differ from a sibling's in their names and a few clauses.
    gpl = "refers to version 3 of the GNU General Public License"
    found["AGPL-3.0"] = [full["GPL-3.0"].replace(gpl, f"[[{gpl.replace('General', 'Affero General')}]]")]
    found["BSD-4-Clause"] = [full["BSD-3-Clause"].replace(
        "3. Neither", "3. All [[advertising materials mentioning features]] or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization.\n\n4. Neither")]
    title = "Creative Commons Attribution 4.0 International Public License"
    for code, words in COMMONS.items():
        named = title.replace("Attribution", words)
        found[f"CC-{code}-4.0"] = [full["CC-BY-4.0"].replace(title, f"[[{named}]]", 1)]
        for version, port in COMMONS_VERSIONS.items():
            found.setdefault(f"CC-{code}-{version}", []).extend((
                f"Licensed under [[CC {code} {version}]].",
                f"This work is licensed under a [[Creative Commons {words} {version}]] {port} License."))
    for short, (name, versions) in GNU.items():
        for version in versions:
            found.setdefault(f"{short}-{version if '.' in version else version + '.0'}", []).extend(gnu_notices(name, version))
    found["LGPL-2.0"] += gnu_notices("GNU Library General Public License", "2")
    for name in [n for n in found if " " not in n]:
        endings = ("", "-only", "-or-later") if "GPL" in name and not name.endswith("later") else ("",)
        found[name] += [f"SPDX-License-Identifier: [[{name}{end}]]" for end in endings if not end or name + end not in found]
    return {name: tuple(texts) for name, texts in found.items()}


NOTICES = all_notices()
