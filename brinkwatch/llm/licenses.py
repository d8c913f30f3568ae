"""Recognise licences by the digest of their canonical text, in Spark SQL.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list numbers, copyright
statements and equivalent spellings. All other words are significant, even on the same line as a copyright statement.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.operators.distributed.joins import broadcast_if_small
from brinkwatch.sources.scratch import materialize

# Maps spellings that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "licencing": "licensing",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Words that indicate licence terms rather than a holder's name. A copyright statement ends before the first of them.
_LICENSE_TERM_WORDS = r"""all\s+rights are be commercial confidential distributed everyone forbidden is licen[cs]ed? may must
    no non noncommercial not only permission permitted prohibited proprietary redistribution released shall spdx this
    use you"""
# Words that follow "copyright" in the licence body, where line wrapping can make it look like a copyright statement.
_PROSE_WORDS = r"""and as disclaimer doctrines for holders? in interest laws? licen[cs]es? line notices? of on or
    owners? protection resulting statements? the\s+library the\s+software to treaty"""
_TERM, _PROSE = (
    rf"\b(?:{'|'.join(words.split())})\b(?![@>])"
    for words in (_LICENSE_TERM_WORDS, _PROSE_WORDS)
)
_HOLDER_NAME = rf"(?:(?!{_TERM}|[.;!]\s).)*+"
_MARKED_COPYRIGHT = r"copyright[\s:]*+(?=\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*+\d{4}"
_UNMARKED_COPYRIGHT = (
    rf"^[^\p{{L}}\p{{N}}]*+copyright:?\s++(?!{_TERM}|{_PROSE})(?=\p{{L}})"
)
# A single word after an initial or abbreviation can be part of the name. Anything longer counts as a new sentence.
_NAME_AFTER_ABBREVIATION = rf"(?<=[\s.]\p{{L}}|inc|ltd|corp|\sco|\s[dj]r)\.\s++(?!{_TERM})\p{{L}}*+(?=\s*+(?:\P{{L}}|and\b|$))"
_COPYRIGHT_STATEMENT = rf"(?:{_MARKED_COPYRIGHT}|{_UNMARKED_COPYRIGHT}){_HOLDER_NAME}(?:{_NAME_AFTER_ABBREVIATION}{_HOLDER_NAME})*+"
_LIST_NUMBER = r"^[^\p{L}\p{N}]*+(\d{1,2}|[a-z]|[ivx]{1,4})[.)]\s+(?=\S)"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def _canonicalize_line(line: Column) -> Column:
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )
    has_copyright_marker = (
        line.contains("copyright") | line.contains("©") | line.contains("(c)")
    )
    stripped = F.when(
        has_copyright_marker, F.regexp_replace(line, _COPYRIGHT_STATEMENT, "")
    ).otherwise(line)
    words = F.split(
        F.substr(stripped, F.length(F.regexp_extract(stripped, _LIST_NUMBER, 0)) + 1),
        r"[^\p{L}\p{N}]+",
    )
    normalized = F.transform(
        words,
        lambda word: F.when(
            word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]
        ).otherwise(word),
    )
    return F.array_join(normalized, "")


def _canonicalize_lines(text: Column) -> Column:
    normalized = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("&"), F.lit(" and ")
    )
    return F.transform(F.split(normalized, r"[\n\r]+"), _canonicalize_line)


def _full_text_digest(lines: Column) -> Column:
    """Hash the concatenated canonical lines.

    "All rights reserved" is treated as part of the copyright statement and removed, unless it is the only content.
    """
    full_text = F.array_join(lines, "")
    terms = F.replace(full_text, F.lit(_ALL_RIGHTS_RESERVED))
    return F.sha2(
        F.when(terms != "", terms).otherwise(
            F.substring(full_text, 1, len(_ALL_RIGHTS_RESERVED))
        ),
        256,
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the entire canonical text. Null is treated as empty text."""
    return F.transform(F.array(_canonicalize_lines(text)), _full_text_digest)[0]


def license_digests(catalog_df: DataFrame) -> DataFrame:
    """Return one row per distinct digest in a table of `license` and `text`.

    Texts with an empty canonical form are dropped, and duplicates keep the alphabetically first `license`. A row may
    provide a precomputed `canonical_sha256`, such as one returned by `scan_licenses`, instead of its text.
    """
    precomputed_cols = (
        ["canonical_sha256"] if "canonical_sha256" in catalog_df.columns else []
    )
    digest = F.coalesce(*precomputed_cols, canonical_digest(F.col("text")))
    digests = catalog_df.where("license IS NOT NULL").select(
        "license", digest.alias("digest")
    )
    return (
        digests.where("digest != sha2('', 256)")
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )


def scan_licenses(docs: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Match each full text, and each of its lines, against the licences in `catalog_df` (see `license_digests`).

    Returns `doc_id`, `canonical_sha256`, `text_license` (the licence matching the full text, or null) and `licenses`
    (a sorted array of that licence and any whose notice matches a whole line). Null and empty texts match nothing. Rows
    are deduplicated by `doc_id` (including null) and canonical text. Texts are never truncated or shuffled. Other
    columns are ignored regardless of their names, and empty input gives empty output.
    """
    lines = docs.select(
        "doc_id", F.explode(F.array(_canonicalize_lines(F.col("text")))).alias("lines")
    )
    digests = lines.withColumn(
        "canonical_sha256", _full_text_digest(F.col("lines"))
    ).selectExpr(
        "doc_id",
        "canonical_sha256",
        "posexplode(array_prepend(transform(lines, line -> sha2(line, 256)), canonical_sha256)) AS (line, digest)",
    )
    joined_df = digests.join(
        broadcast_if_small(materialize(license_digests(catalog_df))), "digest", "left"
    )
    return (
        joined_df.where("line = 0 OR license IS NOT NULL")
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.expr("max(IF(line = 0, license, NULL)) AS text_license"),
            F.expr("array_sort(collect_set(license)) AS licenses"),
        )
    )
