"""Substring deduplication: remove paragraphs and passages that already appear in an earlier document.

Paragraph matching misses passages embedded in other text, so texts are also split into overlapping,
content-defined chunks (flagged by `is_piece`). Paragraphs and chunks, together called *units*, share one pipeline:

1. Identical units are deduplicated into one node, which gets MinHash bands.
2. Nodes that share a band are bucketed together. Large buckets are pruned and split by prefix filtering.
3. Candidate pairs in each bucket are verified by the exact Jaccard similarity of their shingles.
4. The edges are clustered into connected components, and each component is kept only in its first document.

Finally, the boundaries of each removed run of chunks are aligned with those of the duplicated text.
"""

from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertalk.graphs.edges import relabel_nodes
from tickertalk.llm.batches import add_computed_columns
from tickertalk.llm.collisions import find_bucket_collisions
from tickertalk.llm.documents import left_join_on_key, document_key, unused_column_name
from tickertalk.llm.linking import LINK_SCHEMA, SharedBuckets, spanning_links
from tickertalk.llm.prefix_filter import cluster_by_prefix
from tickertalk.llm.repeats import UNIT_FIELDS, RepeatConfig
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

# Buckets with more nodes than this threshold are prefix-filtered in blocks of about WORDS_PER_BLOCK words.
LARGE_BUCKET_THRESHOLD = 32
WORDS_PER_BLOCK = 1 << 14
# During verification, a node uses one extra slot of tile capacity per this many words.
WORDS_PER_PLACE = 128


def remove_repeated_text(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return every row, removing from `text` any passages that also appear in a document with a smaller id.

    Adds `n_removed_words` and `removed`, the removed word ranges (0-based, end-exclusive). Null and empty texts
    and those with nothing to remove are unchanged; a fully duplicated text becomes blank. Repetition within a
    document is preserved. Rows with the same id and text count as one document and get the same result. Other
    rows that share an id are ordered by a hash of their text, and null ids sort first.
    Empty input returns no rows. Each text must fit in a task's memory.
    """
    removals_col = unused_column_name(docs, "_removals")
    deduped_col = unused_column_name(docs, "_shortened")
    texts = docs.select(document_key().alias("doc"), F.col("text").cast("string"))
    with _find_first_occurrences(texts, repeats) as first_occurrences:
        removals = _removals(texts, first_occurrences.rows, repeats)

    def apply_removals(batch: pa.StructArray) -> list:
        return list(
            zip(
                *(
                    repeats.cut(**row) if row else (None, 0, [])
                    for row in batch.to_pylist()
                )
            )
        )

    udf_input = F.when(
        F.isnotnull(removals_col),
        F.struct(
            F.col("text").cast("string").alias("text"),
            F.col(removals_col).alias("runs"),
        ),
    )
    fields = f"{deduped_col} string, n_removed_words long, removed array<struct<start: int, end: int>>"
    with_removals = left_join_on_key(
        docs, document_key(), removals.toDF("doc", removals_col)
    )
    deduped = add_computed_columns(
        with_removals.withColumn(removals_col, udf_input),
        removals_col,
        fields,
        apply_removals,
    )
    return deduped.withColumn("text", F.coalesce(deduped_col, "text")).drop(
        removals_col, deduped_col
    )


def _extract_units(
    texts: DataFrame, repeats: RepeatConfig, banded: bool = False
) -> DataFrame:
    fields = StructType.fromDDL(UNIT_FIELDS + ", bands array<long>" * banded)
    return texts.mapInArrow(
        lambda batches: repeats.units(batches, banded),
        StructType([texts.schema["doc"], *fields]),
    )


def _find_first_occurrences(texts: DataFrame, repeats: RepeatConfig) -> ScratchTable:
    """Find the first occurrence (`doc`, `start`) of each repeated or colliding `node`, and that of its component."""
    first = F.min(F.struct("doc", "start", "length", "is_piece", "bands")).alias(
        "first"
    )
    distinct_units = (
        _extract_units(texts, repeats, banded=True)
        .groupBy("node")
        .agg(first, F.expr("count(*) > 1 AS recurs"))
    )
    with ExitStack() as stack:
        with ScratchTable(
            distinct_units.select("node", "recurs", "first.*"),
            entries=F.sum(F.size("bands")),
        ) as materialized:
            # Chunks of the same document overlap by construction, so they should not be linked as duplicates.
            banded = materialized.rows.withColumn(
                "owner", F.expr("if(is_piece, hash(doc), hash(node))")
            )
            members = stack.enter_context(
                ScratchTable(
                    find_bucket_collisions(
                        banded, materialized.measured["entries"] or 0
                    )
                )
            ).rows
            collision_flags = members.selectExpr("node", "true AS collides").distinct()
            flagged = banded.drop("bands").join(collision_flags, "node", "left")
            nodes = stack.enter_context(
                ScratchTable(flagged.filter("recurs OR collides"))
            ).rows

        excerpts = stack.enter_context(
            ScratchTable(_extract_excerpts(texts, nodes.filter("collides")))
        ).rows
        loads = excerpts.selectExpr("node", f"1 + length / {WORDS_PER_PLACE} AS load")
        with SharedBuckets(
            lookup_join(_split_large_buckets(members, excerpts, repeats), loads, "node")
        ) as buckets:
            clusters = buckets.clusters(lambda tiles: _verify(tiles, excerpts, repeats))

        singletons = nodes.selectExpr(
            "node", "struct(doc, start) AS first", "node AS cluster"
        )
        clustered = relabel_nodes(singletons, "cluster", clusters)
        first_per_cluster = clustered.groupBy("cluster").agg(
            F.min("first").alias("first_of_all")
        )
        return ScratchTable(
            lookup_join(clustered, first_per_cluster, "cluster").drop("cluster")
        )


def _split_large_buckets(
    members: DataFrame, excerpts: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return `members` with each large bucket split by prefix filtering into sub-buckets of possible matches."""

    def compute_shingles(words: pa.Array) -> list[pa.Array]:
        shingles, offsets = repeats.shingles(words)
        return [pa.ListArray.from_arrays(offsets, shingles.view("int64"))]

    large_buckets = ScratchTable(
        members.groupBy("bucket")
        .count()
        .filter(F.col("count") > LARGE_BUCKET_THRESHOLD),
        buckets=F.count("*"),
    )
    if not large_buckets.measured["buckets"]:
        return members
    large_bucket_members, small_bucket_members = (
        lookup_join(members, large_buckets.rows, "bucket", how)
        for how in ("inner", "left_anti")
    )
    largest_per_node = large_bucket_members.groupBy("node").agg(
        F.max(F.struct("count", "bucket")).alias("home")
    )
    shingle_sets = add_computed_columns(
        excerpts.join(largest_per_node, "node"),
        "words",
        "shingles array<long>",
        compute_shingles,
    ).selectExpr(
        "node",
        "array_distinct(transform(shingles, own -> own ^ int(is_piece))) AS shingles",
        f"xxhash64(home, pmod(node, 1 + home.count * length div {WORDS_PER_BLOCK})) AS block",
    )
    clustered = lookup_join(
        large_bucket_members,
        cluster_by_prefix(shingle_sets, repeats.similarity),
        "node",
    )
    return small_bucket_members.unionByName(
        clustered.selectExpr("xxhash64(bucket, cluster) AS bucket", "node")
    )


def _verify(tiles: DataFrame, excerpts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return edges connecting the similar nodes within each tile."""
    tile_members = lookup_join(
        tiles.selectExpr("xxhash64(nodes) AS tile", "explode(nodes) AS node"),
        excerpts,
        "node",
    )
    per_tile = tile_members.groupBy("tile").agg(
        F.collect_list(F.struct("node", "owner", "words")).alias("seats")
    )
    per_tile = per_tile.selectExpr(
        "seats.node AS nodes",
        "seats.owner AS owners",
        r"array_join(seats.words, '\n') AS words",
    )
    return per_tile.mapInArrow(
        lambda batches: spanning_links(repeats.links(batches)), LINK_SCHEMA
    )


def _removals(
    texts: DataFrame, first_occurrences: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return the `runs` to remove from each `doc`, in the format expected by `RepeatConfig.cut`."""
    with ScratchTable(
        _find_duplicate_runs(_extract_units(texts, repeats), first_occurrences)
    ) as runs:
        padding = repeats.margin + repeats.shingle_words
        sources = runs.rows.selectExpr(
            "explode(array_compact(array(opening, closing))) AS source"
        ).distinct()
        context_range = (
            f"greatest(source.start - {padding}, 0) AS start",
            f"{repeats.min_words + 2 * padding} AS length",
        )
        with ScratchTable(
            _extract_excerpts(
                texts, sources.selectExpr("source", "source.doc", *context_range)
            )
        ) as contexts:
            with_context = runs.rows
            for side in ("opening", "closing"):
                context_words = contexts.rows.selectExpr(
                    f"source AS {side}", f"words AS {side}_words"
                )
                with_context = lookup_join(with_context, context_words, side, "left")
            runs_agg = F.collect_list(
                F.struct("start", "end", "opening_words", "closing_words")
            ).alias("runs")
            return ScratchTable(with_context.groupBy("doc").agg(runs_agg)).rows


def _find_duplicate_runs(units: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Merge units whose component appears in an earlier document into contiguous runs.

    For runs of chunks, `opening` and `closing` point to earlier occurrences of the first and last chunk.
    """
    duplicates = (
        lookup_join(units, first_occurrences, "node")
        .filter("doc != first_of_all.doc")
        .selectExpr(
            "doc",
            "is_piece",
            "start",
            "start + length AS end",
            "if(doc != first.doc, first, first_of_all) AS source",
        )
    )
    window = Window.partitionBy("doc", "is_piece").orderBy("start")
    with_gap_flags = duplicates.distinct().withColumn(
        "after_gap", F.col("start") > F.lag("end").over(window)
    )
    runs = with_gap_flags.withColumn(
        "run", F.count_if("after_gap").over(window)
    ).groupBy("doc", "is_piece", "run")
    return runs.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.expr("if(is_piece, min_by(source, start), NULL) AS opening"),
        F.expr("if(is_piece, max_by(source, start), NULL) AS closing"),
    )


def _extract_excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add `words`, the lowercased, space-joined excerpt, to each (`doc`, `start`, `length`) range in `wanted`."""

    def read_excerpts(batch: pa.StructArray) -> list:
        return [[_read_ranges(*row.values()) for row in batch.to_pylist()]]

    ranges_per_doc = wanted.groupBy("doc").agg(
        F.collect_list(F.struct(*wanted.drop("doc").columns)).alias("wanted")
    )
    with_ranges = lookup_join(texts, ranges_per_doc, "doc").withColumn(
        "work", F.struct("text", "wanted.start", "wanted.length")
    )
    with_excerpts = add_computed_columns(
        with_ranges.drop("text"), "work", "words array<string>", read_excerpts
    )
    # Deduplicate so that a document appearing in several input rows yields each excerpt only once.
    return (
        with_excerpts.selectExpr("doc", "inline(arrays_zip(wanted, words))")
        .select("doc", "wanted.*", "words")
        .distinct()
    )


def _read_ranges(text: str, starts: list[int], lengths: list[int]) -> list[bytes]:
    words = text.encode().lower().split()
    return [
        b" ".join(words[start : start + length])
        for start, length in zip(starts, lengths)
    ]
