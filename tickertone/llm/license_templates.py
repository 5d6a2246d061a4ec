"""Built-in licence templates by SPDX identifier: short licences in full, key phrases of long ones, headers, notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Format strings for licence notices, and the common names of each licence to substitute into them.
NOTICE_FORMS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under the terms of {}",
)
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

# Standard licence texts, without their copyright lines.
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
# GNU licence headers, starting after the program name, and the name and version to substitute for each licence.
GNU_HEADERS = (
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version.""",
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License version
    {} as published by the Free Software Foundation.""",
)
GNU_LICENSES = (
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
)
# Long licences share most of their text with related licences, so match on their titles and unique sentences.
LICENSE_KEY_PHRASES = {
    "AGPL-3.0": (
        "GNU Affero General Public License, Version 3, 19 November 2007",
        """The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software.""",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0, January 2004",
        """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections
        1 through 9 of this document.""",
    ),
    "CC0-1.0": ("Creative Commons Legal Code, CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, Version 2, June 1991",),
    "GPL-3.0": (
        "GNU General Public License, Version 3, 29 June 2007",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    "LGPL-2.0": ("GNU Library General Public License, Version 2, June 1991",),
    "LGPL-2.1": ("GNU Lesser General Public License, Version 2.1, February 1999",),
    "LGPL-3.0": (
        "GNU Lesser General Public License, Version 3, 29 June 2007",
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of
        the GNU General Public License, supplemented by the additional permissions listed below.""",
    ),
    "MPL-2.0": (
        'Mozilla Public License Version 2.0: 1. Definitions 1.1. "Contributor" means each individual',
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": BSD_TEXT.format(""),
    "BSD-3-Clause": BSD_TEXT.format(BSD_THIRD_CLAUSE),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The
        software is provided "as is" and the author disclaims all warranties with regard to this software including all
        implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
        direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
        profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection
        with the use or performance of this software.""",
    RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. The Software is provided "as is", without warranty of any kind, express or implied, including but
        not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no
        event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an
        action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or
        other dealings in the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def get_standard_license_texts() -> list[tuple[str, str]]:
    """Return a ``(license_id, text)`` pair for each built-in template."""
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ]
    notices = [
        (license_id, notice_format.format(name))
        for license_id, names in LICENSE_NAMES.items()
        for name in names
        for notice_format in NOTICE_FORMS
    ]
    headers = [
        (license_id, header.format(*args))
        for license_id, *args in GNU_LICENSES
        for header in GNU_HEADERS
    ]
    key_phrases = [
        (license_id, phrase)
        for license_id, phrases in LICENSE_KEY_PHRASES.items()
        for phrase in phrases
    ]
    return [*LICENSE_TEXTS.items(), *headers, *key_phrases, *notices, *spdx_tags]


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a ``(license, text)`` DataFrame that can be unioned with custom ones."""
    licenses, texts = (
        lit(list(column)) for column in zip(*get_standard_license_texts())
    )
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(arrays_zip(licenses, texts)))
        .toDF("license", "text")
    )
