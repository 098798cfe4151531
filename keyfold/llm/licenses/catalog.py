"""Known licence texts and notices in their published wording, keyed by SPDX identifier."""

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Identifier prefix pattern for each licence category, most restrictive first.
CATEGORIES = {
    "non_commercial": "CC-BY-NC",
    "no_derivatives": "CC-BY-ND",
    "copyleft": "[AL]?GPL|MPL|EPL|GFDL|CC-BY-SA",
    "permissive": "MIT|Apache|0?BSD|ISC|Zlib|CC-BY-[0-9]",
    "public_domain": "CC0|Unlicense",
    "other": f"(?!{ALL_RIGHTS_RESERVED})",
    "reserved": ALL_RIGHTS_RESERVED,
}

# Digests of the published texts of long licences, precomputed with ``compute_license_digests``.
# The second digest, where present, covers the terms without the "how to apply" appendix.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ],
    "CC0-1.0": ["2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"],
    "GFDL-1.2-only": [
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"
    ],
    "GFDL-1.3-only": [
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"
    ],
    "GPL-1.0-only": [
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ],
    "GPL-2.0-only": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ],
    "GPL-3.0-only": [
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ],
    "LGPL-2.0-only": [
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ],
    "LGPL-2.1-only": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ],
    "LGPL-3.0-only": [
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"
    ],
    "MPL-1.1": ["53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3"],
    "MPL-2.0": ["8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"],
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT = f"""{_MIT_GRANT}
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_GNU_FAMILY = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Single-sentence notices are generated by combining a subject, a verb and a licence name.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for common notices and full texts of short licences."""
    return _create_license_df(spark, [*_iter_full_texts(), *_iter_notices()], "text")


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and the precomputed full-text ``digest`` for long licences."""
    pairs = [
        (name, digest)
        for name, digests in LONG_TEXT_DIGESTS.items()
        for digest in digests
    ]
    return _create_license_df(spark, pairs, "digest")


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<license_id>.txt`` files into ``license_id`` and ``text`` columns."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return spark.read.text(folder, wholetext=True).select(
        regexp_replace(file_name, r"\.txt$", "").alias("license_id"),
        col("value").alias("text"),
    )


def _create_license_df(
    spark: SparkSession, pairs: list[tuple[str, str]], value_col: str
) -> DataFrame:
    parsed = from_json(lit(json.dumps(pairs)), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(explode(parsed).alias("pair"))
    return pairs_df.selectExpr("pair[0] AS license_id", f"pair[1] AS {value_col}")


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    texts = {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }
    for name, text in texts.items():
        titles = [
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ]
        for title, rights_notice in product(titles, ["", "All rights reserved."]):
            yield name, f"{title}\n{rights_notice}\n{text}"


def _iter_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved"
    yield "MIT", _MIT_GRANT
    yield "Apache-2.0", _APACHE_HEADER
    for code, (name, versions) in _GNU_FAMILY.items():
        for version, work in product(versions, ["program", "library"]):
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{code}-{version}-or-later", header
    for license_id, aliases in _iter_license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        variants = [
            license_id,
            *aliases,
            *(f"the {name}" for name in [f"{license_id} License", *aliases]),
        ]
        for parts in product(_NOTICE_SUBJECTS, _NOTICE_VERBS, variants):
            yield license_id, " ".join(parts)


def _iter_license_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each licence identifier with its aliases."""
    for name in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        yield name, [f"{name} License"]
    yield "Unlicense", ["Unlicense"]
    yield "CC0-1.0", ["CC0", "CC0 1.0 Universal"]
    for code, name in (
        ("Apache", "Apache"),
        ("MPL", "Mozilla Public"),
        ("EPL", "Eclipse Public"),
    ):
        yield f"{code}-2.0", [f"{name} License, Version 2.0", f"{name} License 2.0"]
    for code, (name, versions) in _GNU_FAMILY.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{code}v{short_version}",
            ]
            yield f"{code}-{version}-only", [*aliases, f"{code}-{version}"]
            yield f"{code}-{version}-or-later", [f"{name} or later" for name in aliases]
    for code, version in product(_CC_CODES, ["3.0", "4.0"]):
        name = f"Creative Commons {'-'.join(map(_CC_TERMS.get, code.split('-')))} {version}"
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield f"CC-{code}-{version}", [
            f"{name} License",
            f"a {name} {jurisdiction} License",
        ]
