"""Licence detection by matching hashes of normalised text.

Normalisation lowercases the text, standardises spelling, strips copyright lines and list numbering, and keeps only
letters and digits. All copies of a licence normalise to the same string regardless of line wrapping, comment markers
or copyright holder, while any change to the wording of the terms produces a different one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.frames import text_key, valid_utf8_text, row_struct
from touchline.llm.licence_texts import iter_known_licences
from touchline.operators.lookup import LookupTable, adaptive_skew_join
from touchline.sources.tables import create_small_dataframe

# Maps variant spellings and symbols that are equivalent in a licence to their canonical form.
_EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Matches a copyright notice and an optional "all rights reserved" line after it. Requiring a symbol, year or
# placeholder avoids matching lines of the licence terms that merely start with the word "copyright".
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[])|©|\(c\)[ \t]*+[0-9]{4})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved)?"
)
_LIST_NUMBER = r"\(?(?:[0-9]{1,2}|[a-h])[.)][ \t]"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licences and their notices as a DataFrame with `licence` and `text` columns."""
    return create_small_dataframe(
        spark, iter_known_licences(), StructType.fromDDL("licence string, text string")
    )


def with_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Add `text_licence` (the licence matching the entire `text`) and `licences` (a sorted array of all matches).

    A licence matches if the full text, a paragraph or a line has the same SHA-256 as a catalogue entry after
    normalisation. Mentions within a sentence and modified terms do not match. If several licences match the entire
    text, all are listed and the first in sort order becomes `text_licence`.

    Null, empty or unmatched text yields an empty `licences` and a null `text_licence`. Catalogue rows with a null or
    no words are ignored. Rows are matched independently, whatever their text length and even if `doc_id` is null or
    duplicated. Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    catalogue = (
        built_in_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    catalogue_digests = (
        catalogue.select(
            "licence",
            _remove_line_breaks(_normalise_lines(valid_utf8_text())).alias("unit"),
        )
        .filter("licence IS NOT NULL AND unit != ''")
        .select("licence", F.sha2("unit", 256).alias("digest"))
        .distinct()
    )
    segments = F.array_distinct(
        F.concat(F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n"))
    )
    segment_digests = (
        documents.select(text_key(), _normalise_lines(valid_utf8_text()).alias("lines"))
        .select("key", F.posexplode_outer(segments).alias("place", "unit"))
        .select(
            "key",
            "place",
            F.sha2(_remove_line_breaks(F.coalesce("unit", F.lit(""))), 256).alias(
                "digest"
            ),
        )
    )
    matched_licences = (
        LookupTable.of(catalogue_digests)
        .attach(segment_digests, "digest")
        .groupBy("key")
        .agg(
            F.expr("min(if(place = 0, licence, NULL)) AS text_licence"),
            F.collect_set("licence").alias("licences"),
        )
    )
    keyed_documents = documents.select(
        row_struct(documents, "text_licence", "licences"), text_key()
    )
    return adaptive_skew_join(
        keyed_documents, matched_licences, "key", "left"
    ).selectExpr(
        "row.*", "text_licence", "sort_array(nvl(licences, array())) AS licences"
    )


def _normalise_lines(text: Column) -> Column:
    """Normalise text for licence matching, preserving line breaks."""
    text = F.regexp_replace(
        F.lower(text), rf"(?m)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    for variant, canonical in _EQUIVALENT_WORDS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _remove_line_breaks(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(""))
