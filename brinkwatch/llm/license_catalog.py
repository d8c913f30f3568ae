"""Known licences and notices, as tables of `license` (an SPDX identifier) with a `text` or its `canonical_sha256`."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence families as (SPDX identifier prefix, common names, published versions).
_LICENSE_FAMILIES = [
    ("0BSD", ["0BSD", "BSD Zero Clause"], []),
    ("AGPL", ["AGPL", "GNU AGPL", "GNU Affero General Public"], ["3.0"]),
    ("Apache", ["Apache", "Apache Software"], ["1.1", "2.0"]),
    ("BSD-2-Clause", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"], []),
    ("BSD-3-Clause", ["BSD 3-Clause", "3-Clause BSD", "New BSD"], []),
    ("CC-BY", ["CC BY", "Creative Commons Attribution"], ["3.0", "4.0"]),
    (
        "CC-BY-NC",
        ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-ND",
        ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"],
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-NC-SA",
        ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-ND",
        ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
        ["3.0", "4.0"],
    ),
    (
        "CC-BY-SA",
        ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
        ["3.0", "4.0"],
    ),
    ("CC0", ["CC0", "Creative Commons Zero"], ["1.0"]),
    ("EPL", ["EPL", "Eclipse Public"], ["1.0", "2.0"]),
    ("GPL", ["GPL", "GNU GPL", "GNU General Public"], ["2.0", "3.0"]),
    ("ISC", ["ISC"], []),
    ("LGPL", ["LGPL", "GNU LGPL", "GNU Lesser General Public"], ["2.1", "3.0"]),
    ("MIT", ["MIT"], []),
    ("MPL", ["MPL", "Mozilla Public"], ["1.1", "2.0"]),
    ("Unlicense", ["Unlicense"], []),
]
# `licenses.canonical_digest` of the published texts of long licences. Where a licence has a second digest, it covers
# the text without the appendix that follows the terms.
_LONG_LICENSE_DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    ("CC0-1.0", "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572"),
    ("GFDL-1.2", "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552"),
    ("GFDL-1.3", "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff"),
    ("GPL-1.0", "d1495eb073d4eff50caabc109d9a975343323e25072147f779ceb093736538cf"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "a5f77fc3fca1e8949c299d029ebf7ff26b6de6aadca993cb49a50a1b839f9d22"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "c92a94459392db9c9c4a25fea9ef14c9734631cf426bdd7660605d6cd683bdc2"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "22c78dc979160b953caa2c3d4909d90cb7b93b025773a2193047e9bb8f673686"),
    ("MPL-2.0", "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363"),
]
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]


def _license_title_variants() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, title) for each title variant, such as "GNU GPL v3" or "Apache License, Version 2.0"."""
    for id_prefix, names, versions in _LICENSE_FAMILIES:
        for name, suffix in product(names, ["", "License"]):
            if not versions:
                yield id_prefix, f"{name} {suffix}"
            for version in versions:
                for version_label in sorted({version, version.removesuffix(".0")}):
                    yield f"{id_prefix}-{version}", f"{name} {version_label} {suffix}"
                    for version_prefix in ("", "v", "version "):
                        yield f"{id_prefix}-{version}", f"{name} {suffix} {version_prefix}{version_label}"


def _create_literal_df(
    spark: SparkSession, rows: list[tuple[str, str]], column: str = "text"
) -> DataFrame:
    """Embed the rows in the query plan as a literal, so that executors can read them without a Python worker."""
    serialized = "\x1e".join(map("\x1f".join, rows))
    rows_df = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(serialized), "\x1e")).alias("row")
    )
    return rows_df.select(
        *(
            F.split("row", "\x1f")[i].alias(name)
            for i, name in enumerate(["license", column])
        )
    )


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalog.

    It holds the full texts of short licences (with and without a title), the digests of long licences, and common
    one-line notices.
    """
    titles = sorted(set(_license_title_variants()))
    texts = [("LicenseRef-All-Rights-Reserved", "All rights reserved")]
    spdx_ids = [*dict(titles)]
    spdx_ids += [
        f"{spdx_id}-{scope}"
        for spdx_id in spdx_ids
        if "GPL-" in spdx_id
        for scope in ("only", "or-later")
    ]
    texts += [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids]
    for path in files(__package__).joinpath("license_texts").iterdir():
        spdx_id, body = path.name.removesuffix(".txt"), path.read_text("utf-8")
        variants = [title for identifier, title in titles if identifier == spdx_id]
        headings = [
            "",
            *variants,
            *(f"The {title}" for title in variants),
            *(f"The {title} ({spdx_id})" for title in variants),
        ]
        texts += [(spdx_id, f"{heading}\n{body}") for heading in headings]

    prefixes = [
        f"{subject} {verb} under {article}"
        for subject, verb, article in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, ["", "the"]
        )
    ]
    notices = _create_literal_df(spark, titles).select(
        "*", F.explode(F.lit([*prefixes, "License:"])).alias("opening")
    )
    notices = notices.selectExpr("license", "concat_ws(' ', opening, text) AS text")
    digests = _create_literal_df(spark, _LONG_LICENSE_DIGESTS, "canonical_sha256")
    return (
        _create_literal_df(spark, texts)
        .unionByName(notices)
        .unionByName(digests, allowMissingColumns=True)
    )


def read_license_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one licence per file, identified by the file name without `.txt`, as in the SPDX licence list text folder."""
    return spark.read.text(path, wholetext=True).selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.txt$', '') AS license",
        "value AS text",
    )
