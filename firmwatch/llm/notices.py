"""Default notice templates for license scanning."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each entry is (SPDX identifier, category, license names used in grant statements).
_LICENSES = (
    ("MIT", "permissive", ("the MIT License",)),
    (
        "Apache-2.0",
        "permissive",
        ("the Apache License, Version 2.0", "the Apache License 2.0"),
    ),
    ("BSD-2-Clause", "permissive", ("the BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("the BSD 3-Clause License",)),
    ("ISC", "permissive", ("the ISC License",)),
    (
        "CC-BY-4.0",
        "permissive",
        ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    ),
    ("CC0-1.0", "public-domain", ("CC0 1.0",)),
    ("Unlicense", "public-domain", ("the Unlicense",)),
    ("MPL-2.0", "copyleft", ("the Mozilla Public License, version 2.0",)),
    ("GPL-2.0", "copyleft", ("the GNU General Public License, version 2",)),
    ("GPL-3.0", "copyleft", ("the GNU General Public License, version 3",)),
    ("LGPL-3.0", "copyleft", ("the GNU Lesser General Public License, version 3",)),
    ("AGPL-3.0", "copyleft", ("the GNU Affero General Public License, version 3",)),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    ),
    (
        "CC-BY-NC-4.0",
        "non-commercial",
        ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0"),
    ),
    ("CC-BY-NC-SA-4.0", "non-commercial", ("CC BY-NC-SA 4.0",)),
    ("CC-BY-NC-ND-4.0", "non-commercial", ("CC BY-NC-ND 4.0",)),
    ("LicenseRef-All-Rights-Reserved", "proprietary", ()),
)

_GRANT_TEMPLATES = ("Licensed under {}", "Released under {}")

# Standard wording that identifies a license without an explicit grant statement or SPDX tag.
_STANDARD_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted""",
    "BSD-3-Clause": """nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission""",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "GPL-2.0": """under the terms of the GNU General Public License as published by the Free Software Foundation;
        either version 2 of the License""",
    "GPL-3.0": """under the terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License""",
    "LGPL-3.0": """under the terms of the GNU Lesser General Public License as published by the Free Software
        Foundation, either version 3 of the License""",
    "AGPL-3.0": """under the terms of the GNU Affero General Public License as published by the Free Software
        Foundation, either version 3 of the License""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
}


def build_notice_templates(spark: SparkSession) -> DataFrame:
    """Return ``(license, category, text)`` templates for common grant statements, SPDX tags and standard wording."""
    templates = []
    for spdx_id, category, names in _LICENSES:
        grants = [
            template.format(name) for template in _GRANT_TEMPLATES for name in names
        ]
        for text in filter(
            None,
            [
                *grants,
                f"SPDX-License-Identifier: {spdx_id}",
                _STANDARD_TEXTS.get(spdx_id),
            ],
        ):
            templates.append({"license": spdx_id, "category": category, "text": text})
    return spark.createDataFrame(pa.Table.from_pylist(templates))
