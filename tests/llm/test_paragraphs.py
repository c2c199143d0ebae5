import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    reference_connected_components,
    random_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tickertalk.llm import collisions, paragraphs
from tickertalk.llm.batches import splitmix64, offsets
from tickertalk.llm.minhash import Banding, similar_pairs, similar_within_tiles
from tickertalk.llm.paragraphs import remove_repeated_text
from tickertalk.llm.prefix_filter import cluster_by_prefix
from tickertalk.llm.repeats import RepeatConfig


def word_shingles(text: str, size: int) -> set[tuple]:
    words = text.lower().split()
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def is_similar(left: set, right: set) -> bool:
    return len(left & right) / len(left | right) >= 0.8


def collect_units(docs: list[str]) -> list[tuple[int, int, int, bool]]:
    batches = RepeatConfig().units(
        [pa.record_batch({"doc": range(len(docs)), "text": docs})]
    )
    return sorted(
        tuple(unit.values())[:4] for batch in batches for unit in batch.to_pylist()
    )


def reference_removals(docs: list[str]) -> list[set[int]]:
    """Return the word positions removed from each document under the default config by comparing all unit pairs."""
    words = [text.split() for text in docs]
    units = {
        (doc, pos, n): (is_piece, " ".join(words[doc][pos : pos + n]))
        for doc, pos, n, is_piece in collect_units(docs)
    }
    first_seen = {node: location for location, node in reversed(units.items())}
    shingles = {node: word_shingles(node[1], 5) for node in first_seen}
    owner = {
        node: location[0] if node[0] else node for node, location in first_seen.items()
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(first_seen, 2)
        if a[0] == b[0] and owner[a] != owner[b]
    )
    links = [
        (first_seen[a], first_seen[b])
        for a, b in candidate_pairs
        if is_similar(shingles[a], shingles[b])
    ]
    cluster_roots = reference_connected_components(first_seen.values(), links)

    def find_shared_spans(doc: int, pos: int, node: tuple) -> list[tuple[int, int]]:
        """Return contiguous shingle spans that overlap a piece and occur in its source, clipped to 20 words beyond it."""
        source_doc, start, _ = (
            first_seen[node]
            if first_seen[node][0] < doc
            else cluster_roots[first_seen[node]]
        )
        source_shingles = word_shingles(
            " ".join(words[source_doc][max(start - 25, 0) :][:80]), 5
        )
        match_mask = "".join(
            str(int(tuple(words[doc][i : i + 5]) in source_shingles))
            for i in range(pos + 46)
        )
        spans = (match.span() for match in re.finditer("1+", match_mask))
        return [
            (max(begin, pos - 20), end + 4)
            for begin, end in spans
            if begin <= pos + 25 and end > pos
        ]

    removed_positions = [set() for _ in docs]
    runs = []
    for (doc, pos, length), node in units.items():
        if cluster_roots[first_seen[node]][0] < doc and not node[0]:
            removed_positions[doc].update(range(pos, pos + length))
        elif cluster_roots[first_seen[node]][0] < doc:
            if not runs or runs[-1][-1][:2] < (doc, pos - 30):
                runs.append([])
            runs[-1].append((doc, pos, node))
    for run in runs:
        span = range(
            find_shared_spans(*run[0])[0][0], find_shared_spans(*run[-1])[-1][1]
        )
        removed_positions[run[0][0]].update(span if len(span) >= 30 else ())
    return removed_positions


def test_tuned_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.999, 64)
    assert banding == Banding(bands=14, rows=4)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.1) < 0.002
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.1, 0.999, 8)

    # Each pair of 45-shingle sets shares 40 shingles, giving a Jaccard similarity of 0.8.
    shingles = splitmix64(np.arange(5000 * 50)).reshape(-1, 50)
    bounds = np.arange(5001) * 45
    band_matches = banding.keys(shingles[:, :45].ravel(), bounds) == banding.keys(
        shingles[:, 5:].ravel(), bounds
    )
    assert band_matches.mean() == pytest.approx(0.8**4, abs=0.01)
    assert band_matches.any(axis=1).mean() >= 0.997


def test_similarity_is_exact_at_threshold_and_ignores_duplicates():
    sets = [range(9000), [*range(1000, 10_000), 5000, 5000], range(2001, 11_001)]
    set_ids = np.repeat(np.arange(3), [len(members) for members in sets])
    assert list(zip(*similar_pairs(np.concatenate(sets), set_ids, 0.8))) == [(0, 1)]


@pytest.mark.usefixtures("block_sizes")
def test_paragraph_dedup_matches_brute_force(spark, rng):
    pool = [random_text(rng, 80) for _ in range(3)]
    for _ in range(70):
        pool.append(apply_random_edits(rng, rng.choice(pool), rng.choice([1, 1, 3])))
    docs = [
        [
            rng.choice(pool),
            "a short line that all have",
            random_text(rng, 40),
            rng.choice(pool),
        ]
        for _ in range(40)
    ]

    shingles = {
        line: word_shingles(line, 5)
        for lines in docs
        for line in lines
        if len(line.split()) >= 30
    }
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if len(x & y) / len(x | y) >= 0.8
    ]
    component = reference_connected_components(shingles, links)
    first_doc = {}
    expected = [
        (
            i,
            "\n".join(
                line
                for line in lines
                if line not in shingles or first_doc.setdefault(component[line], i) == i
            ),
        )
        for i, lines in enumerate(docs)
    ]
    # No document is long enough for passage matching, so only paragraphs are compared.
    result_df = remove_repeated_text(
        texts(spark, map("\n".join, docs)), RepeatConfig(passage_words=1000)
    )
    assert len(links) > 20
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_similar_pairs_match_brute_force_for_small_and_large_tiles(rng):
    sets = [rng.choices(range(12), k=25) for _ in range(60)]
    tile_offsets = offsets([2, 8, 9, 1, 30, 3, 7])
    set_offsets = offsets([len(members) for members in sets])
    pairs = (
        pair
        for start, end in zip(tile_offsets, tile_offsets[1:])
        for pair in combinations(range(start, end), 2)
    )
    expected = [(a, b) for a, b in pairs if is_similar(set(sets[a]), set(sets[b]))]
    assert (
        sorted(
            zip(
                *similar_within_tiles(
                    np.concatenate(sets), set_offsets, tile_offsets, 0.8
                )
            )
        )
        == expected
    )


def test_finds_collisions_within_and_across_partitions(spark, rng, monkeypatch):
    monkeypatch.setattr(collisions, "ENTRIES_PER_SHARD", 500)
    rows = [
        (node, node // 3, [*rng.sample(range(-4000, 0), 3), 0 if node % 3 else node])
        for node in range(1000)
    ]
    owner_counts = Counter(
        bucket
        for bucket, _ in {
            (bucket, owner) for _, owner, bands in rows for bucket in bands
        }
    )
    banded_df = create_df(
        spark, "node long, owner int, bands array<long>", rows
    ).repartition(5)
    expected = [
        (bucket, node)
        for node, _, bands in rows
        for bucket in bands
        if owner_counts[bucket] > 1
    ]
    assert_same_rows(collisions.find_bucket_collisions(banded_df, 4000), expected)


def test_prefix_filter_keeps_similar_sets_in_same_cluster(spark, rng):
    templates = [
        range(rng.choice([0, 0, 4]), rng.choice([8, 36, 40])) for _ in range(300)
    ]
    sets = [
        {*template, *rng.sample(range(100, 4000), rng.randrange(14))}
        for template in templates
    ]
    shingles_df = create_df(
        spark, "node long, shingles array<long>", enumerate(map(list, sets))
    )
    cluster_ids = dict(
        collect_tuples(
            cluster_by_prefix(
                shingles_df.withColumn("block", shingles_df.node % 7), 0.8
            )
        )
    )
    links = [
        (a, b) for a, b in combinations(range(300), 2) if is_similar(sets[a], sets[b])
    ]
    assert len(links) > 500 and len(cluster_ids) < 250
    assert all(cluster_ids[a] == cluster_ids[b] for a, b in links)


def test_pieces_are_sparse_but_occur_in_every_passage(rng):
    starts = [
        start
        for _, start, _, is_piece in collect_units([random_text(rng, 20_000)])
        if is_piece
    ]
    assert np.diff([-1, *starts, 20_000 - 29]).max() <= 21 and len(starts) < 20_000 / 13


def test_dedup_with_default_config_matches_brute_force(spark, rng):
    pool = [random_text(rng, 90) for _ in range(3)]
    template = random_text(rng, 44)
    for _ in range(40):
        pool.append(apply_random_edits(rng, rng.choice(pool), rng.choice([1, 1, 3])))
    line_factories = (
        lambda: rng.choice(pool),
        lambda: f"{random_text(rng, 25)} {' '.join(rng.choice(pool).split()[rng.randint(0, 50) :])} {random_text(rng, 25)}",
        lambda: f"{template} {random_text(rng, rng.randint(2, 12))}",
    )
    docs = [
        f"{random_text(rng, 10)}\n{rng.choices(line_factories, [1, 1, 3])[0]()}\n{random_text(rng, 10)}"
        for _ in range(150)
    ]
    results = remove_repeated_text(texts(spark, docs)).orderBy("doc_id").collect()
    assert [
        {pos for span in row.removed for pos in range(*span)} for row in results
    ] == reference_removals(docs)


def test_finds_near_duplicate_among_templated_docs_with_few_comparisons(
    spark, rng, monkeypatch
):
    def spy_on_verify(tiles_df, *args):
        comparison_counts.append(
            tiles_df.selectExpr("sum(size(nodes) * (size(nodes) - 1) / 2)").first()[0]
            or 0
        )
        return original_verify(tiles_df, *args)

    comparison_counts = []
    original_verify = paragraphs._verify
    template_parts = [random_text(rng, 25) for _ in range(2)]
    monkeypatch.setattr(paragraphs, "_verify", spy_on_verify)
    docs = [f" {random_text(rng, 12, 'bb')} ".join(template_parts) for _ in range(6000)]
    docs.append(docs[77].replace(docs[77].split()[31], "other"))
    result_df = remove_repeated_text(texts(spark, docs)).filter("n_removed_words > 0")
    assert collect_tuples(result_df.select("doc_id", "text")) == [(6000, "")]
    assert sum(comparison_counts) < 5 * len(docs)


def test_removes_exactly_the_duplicate_passage_at_any_offset(spark, rng):
    rows, expected = [], []
    for length in (50, 51, 60, 200, 700):
        passage = random_text(rng, length).split()
        for copy_index in range(6):
            prefix, suffix = (
                f"{random_text(rng, rng.randint(1, 400))} own{len(rows)}"
                for _ in range(2)
            )
            body = "".join(
                word + rng.choice("         \n") for word in passage
            ).rstrip()
            rows.append(
                f"{prefix} {body.upper() if copy_index == 3 else body} own{len(rows)} {suffix}"
            )
            expected.append(
                (f"{prefix} own{len(expected)} {suffix}", length)
                if copy_index
                else (rows[-1], 0)
            )
    result_df = (
        remove_repeated_text(texts(spark, rows))
        .orderBy("doc_id")
        .select("text", "n_removed_words")
    )
    assert [tuple(row) for row in result_df.collect()] == expected


def test_deduplicates_long_passages_and_preserves_short_ones(spark, rng):
    source_words = random_text(rng, 60_000).split()
    short_passage = random_text(rng, 27)
    quotes = [
        " ".join(source_words[start : start + rng.randint(50, 90)])
        for start in rng.choices(range(300), k=30)
    ]
    rows = [
        f"{random_text(rng, 150)} {quote} {random_text(rng, 60)} {short_passage}"
        for quote in quotes
    ]
    rows += [
        " ".join(source_words),
        "again and " * 2000,
        f"{random_text(rng, 100)} {'again and ' * 500}",
    ]
    deduped_texts = [
        row.text
        for row in remove_repeated_text(texts(spark, rows)).orderBy("doc_id").collect()
    ]
    shingle_sets = [word_shingles(text, 50) for text in deduped_texts]
    assert not any(a & b for a, b in combinations(shingle_sets, 2))
    assert all(text.endswith(short_passage) for text in deduped_texts[:30])
    assert deduped_texts[-2] == rows[-2] and "again" not in deduped_texts[-1]
    assert deduped_texts[-3].endswith(" ".join(source_words[400:]))


def test_very_long_periodic_texts(spark):
    rows = ["ha " * 200_000, f"first {'ha ' * 300_000}last"]
    result_df = remove_repeated_text(texts(spark, rows)).select("doc_id", "text")
    assert_same_rows(result_df, [(0, rows[0]), (1, "first last")])


def test_handles_edge_case_rows(spark, rng):
    shared = random_text(rng, 35)
    unique = random_text(rng, 60)
    doubled = f"{unique}\n{unique}"
    rows = [
        (1, None),
        (2, ""),
        (None, shared),
        (3, f" head\r\n{shared}\n\ntail é\n"),
        (4, shared),
        (5, doubled),
        (5, doubled),
    ]
    results = remove_repeated_text(
        with_conflicting_columns(texts(spark, rows), "removed", "words")
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert_same_rows(
        [
            (row.doc_id, row.text, [tuple(span) for span in row.removed])
            for row in results
        ],
        [
            (1, None, []),
            (2, "", []),
            (None, shared, []),
            (3, " head\r\ntail é\n", [(1, 36)]),
            (4, "", [(0, 35)]),
        ]
        + [(5, doubled, [])] * 2,
    )


def test_empty_input(spark):
    assert remove_repeated_text(texts(spark, [])).count() == 0
