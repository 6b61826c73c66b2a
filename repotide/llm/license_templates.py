"""Standard public notices and opening text of common licenses, by SPDX identifier."""

# An "all rights reserved" notice, which applies only when no license is granted.
NO_LICENSE = "LicenseRef-All-Rights-Reserved"

_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "Licensed under the GNU {name}, version {version}.",
    "GNU {name} Version {version}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version.",
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_WORDINGS = (
    "Licensed under CC {code} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions:"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy of the License at"
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    " of the MPL was not distributed with this file, You can obtain one at"
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this permission"
    " notice appear in all copies."
)

# (license identifier, notice text) pairs. A license can have multiple templates.
TEMPLATES = (
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", _BSD + _NO_ENDORSEMENT),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("ISC", _ISC),
    ("ISC", "Licensed under the ISC License."),
    ("MIT", _MIT),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", _MOZILLA),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx_id, template.format(name=name, version=version))
        for spdx_id, name, version in _GNU
        for template in _GNU_WORDINGS
    ),
    *(
        (f"CC-{code}-4.0", template.format(code=code, name=name))
        for code, name in _CREATIVE_COMMONS
        for template in _CREATIVE_COMMONS_WORDINGS
    ),
    (NO_LICENSE, "All rights reserved."),
)
