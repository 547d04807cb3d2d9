"""Licence detection by hashing normalized text, using built-in Spark functions.

Documents and known licences are normalized, broadly following the SPDX matching guidelines, and
joined on the SHA-256 of the result. A single changed word therefore prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.corpus import sanitize_text
from hazecast.llm.licence_texts import iter_licence_texts
from hazecast.operators.joins import fits_broadcast
from hazecast.sources.scratch import pin
from hazecast.sources.small import create_small_dataframe

# Spelling variants and their canonical forms, as lowercase stems without spaces.
_EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Match a copyright statement or list numbering at the start of a line, after any comment markers.
# A statement needs a symbol or a year, so a wrapped "copyright notice, this list" does not match.
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*+(?:©|\(c\)|[\d<\[{])|©|\(c\)[ \t]*+\d{4})"
_COPYRIGHT_END_PATTERN = (
    r"(?=all rights reserved|(?:licen[sc]ed|released|distributed) under|\n)"
)
_LINE_PREFIX_PATTERN = rf"\n[ \t#*/;%!<>-]*+(?:{_COPYRIGHT_PATTERN}[^\n]*?{_COPYRIGHT_END_PATTERN}|(?:\d\d?[.)]|\(?[a-z]\))(?=[ \t]))"
_ALL_RIGHTS_RESERVED = "allrightsreserved"


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue, with columns ``licence`` (an SPDX identifier) and ``text``."""
    return create_small_dataframe(
        spark, iter_licence_texts(), "licence string, text string"
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from one text file per licence, such as the SPDX list's ``Apache-2.0.txt``.

    The ``licence`` column is the file name without ``.txt``.
    """
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(str(directory), wholetext=True).select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("licence"),
        F.col("value").alias("text"),
    )


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a licence catalogue.

    Case, punctuation, whitespace, list numbering, copyright statements and spelling variants are
    ignored. ``catalogue`` has the schema of ``load_builtin_licences``, which is the default.

    Returns ``doc_id``; ``digest`` of the normalized text; ``licence``, the identifier matching the
    full text (the smallest if several match, null if none does); and ``notices``, the sorted
    identifiers of all matches. A null or empty text matches nothing. Rows are deduplicated by id
    (including null) and normalized text. Other columns are ignored.
    """
    if catalogue is None:
        catalogue = load_builtin_licences(documents.sparkSession)
    lookup = pin(
        catalogue.select(
            "licence", _join_normalized_lines(_normalize_lines("text")).alias("unit")
        )
        .where(F.col("unit") != "")
        .select("licence", F.sha2("unit", 256).alias("key"))
        .distinct()
    )
    lines, full_text = F.col("lines"), F.col("entire")
    paragraphs = F.when(lines.contains("\n\n"), F.split(lines, "\n\n")).otherwise(
        F.array()
    )
    parts = F.concat(
        F.split(lines, "\n"), F.transform(paragraphs, _join_normalized_lines)
    )
    join_keys = F.array_append(
        F.transform(parts, lambda part: F.sha2(part, 256)), F.col("digest")
    )
    is_full_text = F.col("key") == F.col("digest")
    return (
        documents.select("doc_id", _normalize_lines("text").alias("lines"))
        .withColumn("entire", _join_normalized_lines(lines))
        .withColumn("digest", F.sha2(full_text, 256))
        .select("doc_id", "digest", F.explode(join_keys).alias("key"))
        .join(F.broadcast(lookup) if fits_broadcast(lookup) else lookup, "key", "left")
        .where(is_full_text | F.isnotnull("licence"))
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set("licence")).alias("notices"),
        )
    )


def _normalize_lines(text_col: str) -> Column:
    """Normalize a text column for matching, keeping only letters, digits and line breaks."""
    padded = F.concat(F.lit("\n"), F.lower(sanitize_text(text_col)), F.lit("\n"))
    lines = F.regexp_replace(
        F.regexp_replace(padded, _LINE_PREFIX_PATTERN, "\n"), r"[^\p{LD}&\n]+", ""
    )
    for variant, canonical in _EQUIVALENT_WORDS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return lines


def _join_normalized_lines(lines: Column) -> Column:
    """Concatenate normalized lines into a single string.

    When followed by other text, "all rights reserved" is removed as part of the copyright line.
    """
    joined = F.replace(lines, F.lit("\n"))
    return F.regexp_replace(joined, f"{_ALL_RIGHTS_RESERVED}(?=.)", "")
