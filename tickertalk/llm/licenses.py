"""Licence detection by joining digests of canonicalised text against those of known licences.

Each full text is hashed and joined. Since a licence is often only part of a document, tasks also receive the prefix
and length of each known licence. If a line starts with a known prefix and the corresponding length ends on a line
boundary, that span is hashed and joined too. This finds the same matches as hashing every span of lines.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.llm.batches import add_computed_columns, fill_null_texts
from tickertalk.llm.canonical import RESERVATION, CanonicalText, digest
from tickertalk.llm.documents import document_key
from tickertalk.llm.known_licenses import iter_license_texts
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.totals import union_sources
from tickertalk.workspace import ScratchTable

# Ordered by precedence, strictest first. Any licence grant overrides a bare reservation of rights.
CATEGORIES = ("restricted", "copyleft", "other", "permissive", "reserved")

# Limits on the size and number of prefixes sent to tasks. Larger catalogues are processed in multiple passes.
PREFIX_BYTES = 24
OPENINGS_PER_PASS = 200_000

# Canonicalised phrases that restrict the rights a licence grants.
_RESTRICTION_PATTERN = re.compile(
    rb"(?:is|are|strictly|expressly|use|training)(?:forbidden|prohibited|notpermitted|notallowed)"
    rb"|(?:may|must|shall|can|do)not(?:be)?(?:use|cop[yi]|sold|sell|train|(?:re)?distribute)"
    rb"|(?:no|non|notfor)commercial|(?:use|purposes)only|goodnotevil"
)
_PARTS_SCHEMA = "parts array<struct<first_line: int, last_line: int, entire: boolean, digest: binary, restricts: boolean>>"


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the `license`, `category` and `text` of the bundled licences, headers and notices."""
    return spark.createDataFrame(
        pa.table(list(zip(*iter_license_texts())), ["license", "category", "text"])
    )


def read_licenses(spark: SparkSession, path: str, category: str = "other") -> DataFrame:
    """Read a directory with one `<identifier>.txt` per licence, using the same schema as `builtin_licenses`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(license_id, F.lit(category), "value").toDF(
        "license", "category", "text"
    )


def scan_licenses(docs: DataFrame, licenses_df: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `licenses`, strictest `category`, `is_license_text` and `matches`.

    A match is a span of whole lines from `first_line` to `last_line` (1-based). A matched document with restrictions
    outside its matches is flagged `has_added_terms` and categorised as `restricted`. This check recognises only
    common English phrases, so only `is_license_text` guarantees that there are no additional terms.

    Unmatched texts, including null and empty ones, get empty lists and a null category. Rows are deduplicated by id
    and text, other columns are ignored, and empty input returns no rows. If several known licences have the same
    text, all are reported. Each text must fit in a task's memory.
    """
    signature_schema = "digest binary, opening binary, length int"
    signatures_df = add_computed_columns(
        licenses_df.select("license", "category", "text"),
        "text",
        signature_schema,
        _text_signatures,
    ).drop("text")
    # Materialise the catalogue so that Spark knows its size and can broadcast it if it is small.
    catalogue = ScratchTable(
        signatures_df.filter("license IS NOT NULL AND length > 0").distinct(),
        texts=F.count("*"),
    )

    texts = docs.select(document_key().alias("doc"), "text")
    num_passes = max(math.ceil(catalogue.measured["texts"] / OPENINGS_PER_PASS), 1)
    matched_dfs = []
    for pass_index in range(num_passes):
        shard_df = catalogue.rows.filter(
            F.pmod(F.hash("digest"), F.lit(num_passes)) == pass_index
        )
        matched_dfs.append(ScratchTable(_matched_parts(texts, shard_df)).rows)

    match = F.when(
        F.isnotnull("license"), F.struct("first_line", "last_line", "license")
    )
    category_rank = F.nullif(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    )
    aggregated_df = (
        union_sources(*matched_dfs)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.min_by("category", category_rank).alias("category"),
            F.expr("any(entire AND license IS NOT NULL) AS is_license_text"),
            F.sort_array(F.collect_set(match)).alias("matches"),
            F.expr("collect_set(if(restricts, first_line, NULL)) AS restricting"),
        )
    )
    added_terms_sql = "exists(restricting, line -> NOT exists(matches, own -> line >= own.first_line AND line <= own.last_line))"
    result_df = aggregated_df.withColumn(
        "has_added_terms", F.expr(f"size(matches) > 0 AND {added_terms_sql}")
    ).drop("restricting")
    result_df = result_df.withColumn(
        "category", F.expr(f"if(has_added_terms, '{CATEGORIES[0]}', category)")
    )
    return result_df.select(F.col("doc.id").alias("doc_id"), *result_df.columns[1:])


def _text_signatures(texts: pa.Array) -> list:
    canonical_texts = (
        CanonicalText.of(text).entire for text in fill_null_texts(texts).to_pylist()
    )
    return list(
        zip(
            *(
                (digest(content), content[:PREFIX_BYTES], len(content))
                for content in canonical_texts
            )
        )
    )


def _matched_parts(texts: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Return the spans of each `doc` that match a known `license`, cover its `entire` text, or restrict its use."""
    signatures = catalogue_df.select("opening", "length").distinct().collect()
    lengths_by_prefix = defaultdict(set)
    prefix_size = min((len(prefix) for prefix, _ in signatures), default=0)
    for prefix, length in signatures:
        lengths_by_prefix[bytes(prefix[:prefix_size])].add(length)

    def extract_batch_parts(batch: pa.Array) -> list:
        return [
            [
                list(
                    _extract_parts(
                        CanonicalText.of(text), lengths_by_prefix, prefix_size
                    )
                )
                for text in fill_null_texts(batch).to_pylist()
            ]
        ]

    candidates_df = add_computed_columns(
        texts, "text", _PARTS_SCHEMA, extract_batch_parts
    ).selectExpr("doc", "inline(parts)")
    joined_df = lookup_join(
        candidates_df,
        catalogue_df.select("digest", "license", "category"),
        "digest",
        "left",
    )
    return joined_df.filter("entire OR restricts OR license IS NOT NULL").drop("digest")


def _extract_parts(
    text: CanonicalText, lengths_by_prefix: Mapping[bytes, set[int]], prefix_size: int
) -> Iterator[tuple]:
    content, bounds, rights_reserved_lines = text

    def get_line_range(start: int, end: int) -> tuple[int, int]:
        return bisect_right(bounds, start), bisect_left(bounds, end)

    line_ends = set(bounds)
    spans = {(0, len(content))}
    for start in line_ends:
        ends = (
            start + length
            for length in lengths_by_prefix.get(
                content[start : start + prefix_size], ()
            )
        )
        spans.update((start, end) for end in ends if end in line_ends)
    for start, end in spans:
        yield *get_line_range(start, end), end - start == len(content), digest(
            content[start:end]
        ), False
    for line_index in rights_reserved_lines:
        yield line_index + 1, line_index + 1, not content, digest(RESERVATION), False
    if len(spans) > 1 or rights_reserved_lines:
        for restriction in _RESTRICTION_PATTERN.finditer(content):
            yield *get_line_range(*restriction.span()), False, None, True
