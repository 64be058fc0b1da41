"""Catalogs of known licences, as tables of ``license_id`` with a ``text`` or its ``digest``."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX ids mapped to the aliases used in licence titles and notices.
_LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "GPL-3.0-or-later": ("GNU General Public License, version 3 or later",),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
    "Zlib": ("zlib License",),
}
# Canonical digests of the full published texts of long licences.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": "01c20e26465f9c93d376adf08368e685cdc76ce73c15f74f0a5388e4bdb237b8",
    "Artistic-1.0-Perl": "223c0d46cce6822f077e8ad187b2f1c1897e8c220241a02e23c6b9d1a3c1b944",
    "CC0-1.0": "97861791a04618635db9f8ce77707e077c0268928668a71ecb0c80496c5d4578",
    "GFDL-1.2-only": "b120fe173f3527afe8c48b7e66ca92e889d2667af13201f615b25a07f0ccf9b2",
    "GFDL-1.3-only": "50538aef014c762c0ebbb5db6aeb854de218eab5b7454c865182262e284adecf",
    "GPL-1.0-only": "1d6e604bd990fc465bc8458a6ac625b08b18d5916d2e410d7239aeed3232ce45",
    "GPL-2.0-only": "04ddcaac4bbee41ce240c2a3fd422e248481f9bc7e24fc72f836218a30e82950",
    "GPL-3.0-only": "c8a714ce4a5616b32e695e2fed5962fc46b558a9106535b3adfaba62c9da9861",
    "LGPL-2.0-only": "1ffcd97783b250e9e9738d96198aa39d4949dc6a0ed2e3f964b142a5662f9462",
    "LGPL-2.1-only": "7f1477a5ecb0652d42b0d5eb750db55b169653a66ad5d1d740b09f59a499228e",
    "LGPL-3.0-only": "59fcd3ae4221576721e3adf60565b6333131dd78b87ef8e2fe05548da0cf568c",
    "MPL-1.1": "45b4829fc0fe662d272191552a2fad7a8b72376470e0ea5426b7bd8c14639ff4",
    "MPL-2.0": "fc62887a21392fb2335d4aea258566985ecd6a64d20b195c54997885554b1e42",
}
# A notice consists of one option from each group, followed by a licence name.
_NOTICE_PARTS = (
    ("", "This file is", "This project is", "This software is", "This work is"),
    ("distributed under", "licensed under", "released under"),
    ("", "the"),
)


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load common short licences, headers and notices as ``text``, and long licences as ``digest``."""
    texts = [
        *_iter_license_texts(),
        *_generate_notices(),
        (RIGHTS_RESERVED, "All rights reserved."),
    ]
    rows = [{"license_id": spdx_id, "text": text} for spdx_id, text in texts]
    rows += [
        {"license_id": spdx_id, "digest": digest}
        for spdx_id, digest in LONG_LICENSE_DIGESTS.items()
    ]
    schema = pa.schema(dict.fromkeys(("license_id", "text", "digest"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read licences from a directory of files named ``ID.txt``, such as the SPDX licence list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    for file in (resources.files(__package__) / "license_texts").iterdir():
        license_id = file.name.removesuffix(".txt")
        body = file.read_text(encoding="utf-8")
        yield license_id, body
        for article, name in product(("", "The"), _LICENSE_NAMES[license_id]):
            yield license_id, f"{article} {name}\n\n{body}"


def _generate_notices() -> Iterator[tuple[str, str]]:
    for license_id, names in _LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for parts in product(*_NOTICE_PARTS, (license_id, *names)):
            yield license_id, " ".join(parts)
