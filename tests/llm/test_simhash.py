import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    reference_connected_components,
    random_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tickertalk.llm.simhash import (
    SimHash,
    cluster_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_within_hamming_distance(a: int, b: int, max_distance: int = 3) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_near_duplicate_groups_match_brute_force(spark, rng):
    originals = [random_text(rng, 200) for _ in range(6)]
    rows = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(120)
    ]
    rows += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "TWO  words",
        "É é\xa0x\x1c\x0by z",
        "a b c d",
        random_text(rng, 70_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_connected_components(range(len(rows)), edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert_same_rows(
        near_duplicate_groups(texts(spark, rows)),
        [(i, f"{fp:016x}", component_ids[i]) for i, fp in enumerate(fingerprints)],
    )


@pytest.mark.usefixtures("block_sizes")
def test_clustering_dense_fingerprints_matches_brute_force(spark, rng):
    base_fingerprint = -rng.getrandbits(63)
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(20), rng.randint(1, 7)))
        for _ in range(150)
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    clusters_df = cluster_fingerprints(
        create_df(spark, "fingerprint long", zip(fingerprints))
    )
    assert dict(collect_tuples(clusters_df)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    "simhash",
    [SimHash(), SimHash(max_distance=4, segment_bits=4), SimHash(max_distance=0)],
)
def test_every_set_of_differing_axes_is_excluded_by_at_least_one_grid(simhash):
    grids = simhash.grids()
    for axes in combinations(range(grids.shape[1]), simhash.max_distance):
        assert not grids[:, axes].any(axis=1).all()


def test_segment_count_distance_is_lower_bound_on_hamming_distance():
    left, right = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (2, 1000))
    manhattan = np.abs(
        SimHash().segment_counts(left) - SimHash().segment_counts(right)
    ).sum(axis=1)
    assert (manhattan <= np.bitwise_count((left ^ right).view(np.uint64))).all()
    assert SimHash().segment_counts(np.array([-1, 0b0111])).tolist() == [
        [2] * 32,
        [2, 1] + [0] * 30,
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A b c"),
        (7, "a b c"),
        (5, "d e f"),
        (None, "g h i"),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(texts(spark, rows), "fingerprint", "leader")
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df,
        [(5, 5), (5, 5), (None, 5), (7, 5), (5, 5), (None, None), (8, 8), (9, 8)],
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df.collect())
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "a b c"), (5, "d e f"), (None, "g h i"), (8, None)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(texts(spark, [])).count() == 0
