"""Text templates for common licence declarations, keyed by SPDX identifier.

Each template is about a paragraph long: a one-line notice, the standard file header, or the opening
of the licence text.
"""

# Identifier for a work whose notice grants no licence.
PROPRIETARY = "LicenseRef-Proprietary"
# Identifier for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed."""


def _gnu_templates(
    title: str, short_name: str, version: str, date: str
) -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {title}, version {version}.",
        f"Licensed under the {short_name} v{version}.",
        f"GNU {title} Version {version}, {date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {title} as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version.""",
    )


def _creative_commons_templates(code: str, terms: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
    )


def _versioned_templates(title: str, version: str) -> tuple[str, ...]:
    return f"{title} Version {version}", f"Licensed under the {title} v{version}."


def _gfdl_templates(version: str, date: str) -> tuple[str, ...]:
    return (
        f"GNU Free Documentation License Version {version}, {date}",
        f"""Permission is granted to copy, distribute and/or modify this document under the terms of
        the GNU Free Documentation License, Version {version} or any later version published by the
        Free Software Foundation""",
    )


TEMPLATES = {
    "0BSD": ("BSD Zero Clause License", f"{_ISC_GRANT}."),
    "AGPL-3.0": _gnu_templates(
        "Affero General Public License", "AGPL", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    "Artistic-1.0": ('The "Artistic License"',),
    "Artistic-2.0": ("The Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        _BSD_NO_ENDORSEMENT,
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    "BSL-1.0": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ),
    "CDDL-1.0": _versioned_templates(
        "Common Development and Distribution License (CDDL)", "1.0"
    ),
    "EPL-1.0": _versioned_templates("Eclipse Public License", "1.0"),
    "EPL-2.0": _versioned_templates("Eclipse Public License", "2.0"),
    "GFDL-1.2": _gfdl_templates("1.2", "November 2002"),
    "GFDL-1.3": _gfdl_templates("1.3", "3 November 2008"),
    "GPL-1.0": _gnu_templates("General Public License", "GPL", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General Public License", "GPL", "3", "29 June 2007"),
    "ISC": (
        "Licensed under the ISC License.",
        f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    "LGPL-2.0": _gnu_templates(
        "Library General Public License", "LGPL", "2", "June 1991"
    ),
    "LGPL-2.1": _gnu_templates(
        "Lesser General Public License", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "Lesser General Public License", "LGPL", "3", "29 June 2007"
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    "MPL-1.1": _versioned_templates("Mozilla Public License", "1.1"),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "PSF-2.0": _versioned_templates("Python Software Foundation License", "2"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (
        "Licensed under the zlib License.",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions:""",
    ),
    PROPRIETARY: ("All rights reserved.",),
}
