"""Default phrases and templates for the licence scan."""

# Maps each licence name to the label assigned to its mentions.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
# Maps Creative Commons licence codes to their full names.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs, where the text is the licence's published grant or a standard notice.
TEMPLATES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("mit", "under the MIT License"),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("apache", "under the Apache License, Version 2.0"),
    ("gpl", _GNU_NOTICE.format("General Public License", "3")),
    ("gpl", "under the GNU General Public License"),
    ("lgpl", _GNU_NOTICE.format("Lesser General Public License", "3")),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("agpl", _GNU_NOTICE.format("Affero General Public License", "3")),
    ("agpl", "under the GNU Affero General Public License"),
    ("bsd-2-clause", _BSD_TERMS),
    (
        "bsd-3-clause",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (f"cc-{code.lower()}", f"under CC {code} 4.0")
        for code in _CREATIVE_COMMONS_VARIANTS
    ),
    *(
        (f"cc-{code.lower()}", f"Creative Commons {terms} 4.0 International")
        for code, terms in _CREATIVE_COMMONS_VARIANTS.items()
    ),
    ("all-rights-reserved", "All rights reserved"),
)
