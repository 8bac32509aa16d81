"""License notices inside documents."""

from __future__ import annotations

from collections import Counter
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.containment import find_references
from smogcast.llm.tables import table

#: License identifiers and the wording of their usual notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL", "licensed under the GNU General Public License"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero"),
    ("CC0-1.0", "Licensed under CC0"),
    ("CC0-1.0", "Released under CC0"),
    ("CC0-1.0", "marked with CC0"),
    ("EPL", "under the terms of the Eclipse Public License"),
    ("EPL", "Licensed under the Eclipse Public License"),
    ("BSL-1.0", "under the Boost Software License"),
    ("Zlib", "under the zlib license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "under the Unlicense"),
    ("CDDL", "under the terms of the Common Development and Distribution License"),
    ("CDDL", "subject to the terms of the Common Development and Distribution License"),
    ("EUPL", "Licensed under the EUPL"),
    ("OFL-1.1", "licensed under the SIL Open Font License"),
    ("Artistic", "under the terms of the Artistic License"),
    ("GFDL", "under the terms of the GNU Free Documentation License"),
    ("proprietary", "All rights reserved"),
]
#: Creative Commons licenses, with the names that their versions have in official notices.
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
#: SPDX identifiers of each license.
SPDX = {
    "Apache-2.0": ["Apache-2.0"],
    "MIT": ["MIT"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"],
    "ISC": ["ISC"],
    **{
        name: [f"{name}-{version}{end}" for version in versions for end in ("", "+", "-only", "-or-later")]
        for name, versions in {
            "GPL": ["1.0", "2.0", "3.0"], "LGPL": ["2.0", "2.1", "3.0"], "AGPL": ["1.0", "3.0"], "GFDL": ["1.1", "1.2", "1.3"],
        }.items()
    },
    "MPL-1.1": ["MPL-1.1"],
    "MPL-2.0": ["MPL-2.0", "MPL-2.0-no-copyleft-exception"],
    **{f"CC-{code}": [f"CC-{code}-{version}" for version in _CC_VERSIONS] for code in CREATIVE_COMMONS},
    "CC0-1.0": ["CC0-1.0"],
    "EPL": ["EPL-1.0", "EPL-2.0"],
    "BSL-1.0": ["BSL-1.0"],
    "Zlib": ["Zlib"],
    "Unlicense": ["Unlicense"],
    "CDDL": ["CDDL-1.0", "CDDL-1.1"],
    "EUPL": ["EUPL-1.1", "EUPL-1.2"],
    "OFL-1.1": ["OFL-1.1"],
    "Artistic": ["Artistic-1.0", "Artistic-1.0-Perl", "Artistic-2.0"],
}
#: The tag of an SPDX line, and each operator after it, which stands before a further identifier. `\G` is the end of
#: the match before, so that operators count only behind a tag, however long the line.
_SPDX_TAG = r"SPDX-License-Identifier:|(?!^)\G([^\n]*?)\b(?:OR|AND)\b"
_TAG_WORDS = " spdx license identifier "

#: Paragraphs of license texts with fewer words say too little to be sought.
PARAGRAPH_WORDS = 15


def license_templates() -> list[tuple[str, str]]:
    """License names and the texts by which they are found: notices, SPDX lines and paragraphs of full texts.

    The texts lie in `license_texts`, named after the license and, behind `_`, its version. A
    paragraph that also stands in another license's text tells nothing and is left out. For this
    reason the text of GPL 3 lacks the sections that it shares with AGPL 3.
    """
    found = list(NOTICES)
    for code, titles in CREATIVE_COMMONS.items():
        texts = [f"under {article} Creative Commons {title}" for article in ("a", "the") for title in titles]
        texts += [f"Licensed under CC {code}", f"Licensed under CC-{code}", f"creativecommons.org/licenses/{code}/"]
        texts += [f"Licensed under CC-{code}-{version}" for version in _CC_VERSIONS]
        found += [(f"CC-{code}", text) for text in texts]
    found += [(name, _TAG_WORDS + identifier) for name, identifiers in SPDX.items() for identifier in identifiers]
    paragraphs: dict[str, dict[str, set]] = {}
    for file in sorted(files("smogcast.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        own = paragraphs.setdefault(file.name.removesuffix(".txt").split("_")[0], {})
        for text in file.read_text("utf-8").split("\n\n"):
            words = text.translate(_BLANK).lower().split()
            if len(words) >= PARAGRAPH_WORDS:
                own[" ".join(words)] = set(zip(words, words[1:], words[2:]))
    licenses = Counter(run for own in paragraphs.values() for run in set().union(*own.values()))
    for name, own in paragraphs.items():
        found += [(name, text) for text, runs in own.items() if 2 * sum(licenses[run] > 1 for run in runs) < len(runs)]
    return found


def license_notices(docs: DataFrame, words: int = 3, percent: int = 80) -> DataFrame:
    """Find the license notices and texts that documents carry, by their word shingles.

    `docs` has `doc_id` and `text`; other columns are ignored. Punctuation counts as white space,
    and A-Z are lower-cased. Returns one row per document and license: `doc_id`, `license`,
    `notices` (how many different notices and paragraphs matched) and `containment` (of the best match, 0 to 1).
    Documents without a notice, null and empty texts give no row. Rows that repeat an id count as
    one document.
    """
    templates = license_templates()
    text = F.regexp_replace(F.col("text").cast("string"), _SPDX_TAG, "$1" + _TAG_WORDS)
    rows = docs.select(F.col("doc_id").alias("id"), F.translate(text, _MARKS, " " * len(_MARKS)).alias("text"))
    found = find_references(rows, [text.translate(_BLANK) for _, text in templates], words, percent)
    names = F.array(*[F.lit(name) for name, _ in templates])
    return (
        found.withColumn("license", F.get(names, F.col("reference")))
        .groupBy(F.col("id").alias("doc_id"), "license")
        .agg(
            F.countDistinct("reference").alias("notices"),
            F.max(F.col("shared") / F.col("shingles")).alias("containment"),
        )
    )


_MARKS = ".,;:!?\"'()[]{}<>*#/|"
_BLANK = str.maketrans(dict.fromkeys(_MARKS, " "))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All license notices in all documents."""
    return license_notices(table(spark, folder, "documents"))
