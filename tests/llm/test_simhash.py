from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from barscope.llm import queries
from barscope.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    fingerprint,
    find_near_duplicate_links,
)
from tests.llm.corpora import (
    create_df,
    compute_reference_components,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = [b" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    """Return the index pairs of unsigned fingerprints within the given Hamming distance."""
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def test_corpus_clusters_match_all_pairs_comparison(spark, medium_tables):
    docs = sorted(
        read_parquet_rows(medium_tables, "documents"), key=lambda doc: doc["doc_id"]
    )
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [compute_reference_fingerprint(doc["text"]) for doc in docs]
    roots = compute_reference_components(
        range(len(docs)), find_near_pairs(fingerprints, 4)
    )
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[roots[n]], roots[n] == n)
        for n in sorted(roots)
    ]
    assert sorted(queries.near_copies(spark, medium_tables).collect()) == expected


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, size):
    texts = [None, "", " \n", "One", "A\x0bb  É d", "a b c d", "a b c d e", "a b " * 9]
    texts += [
        generate_text(1, 150_000),
        "a" + " " * 600_000 + "b",
        "x" * 600_000 + " b c d e",
    ]
    rows = (
        create_df(spark, enumerate(texts))
        .select("doc_id", fingerprint("text", size))
        .collect()
    )
    expected = [compute_reference_fingerprint(text, size) for text in texts]
    assert [value % 2**64 for _, value in sorted(rows)] == expected


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 1024), (4, 24), (1, 24), (7, 1024)]
)
def test_links_yield_same_components_as_all_pairs_comparison(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        value = rng.getrandbits(64)
        for num_flips in (distance, distance, distance + 1, distance):
            fingerprints.add(
                value := flip_bits(value, rng.sample(range(64), num_flips))
            )
    # These fingerprints share most bits, creating hot buckets with few near-duplicate pairs.
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [bit for bit in range(43) if bit % 5]
    fingerprints |= {
        flip_bits(base_fingerprint, rng.sample(variable_bits, rng.randint(3, 6)))
        for _ in range(400)
    }

    sorted_fingerprints = np.array(sorted(fingerprints), np.uint64)
    indices = {
        value: index
        for index, value in enumerate(sorted_fingerprints.view(np.int64).tolist())
    }
    links_df = find_near_duplicate_links(
        create_df(spark, zip(indices), "fingerprint long"), distance, bucket_size
    )
    actual = compute_reference_components(
        indices.values(), [(indices[a], indices[b]) for a, b in links_df.collect()]
    )
    assert actual == compute_reference_components(
        indices.values(), find_near_pairs(sorted_fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, either_join):
    text = generate_text(1, 3000)
    rows = [(10 + n, f"{text} edit{n % 20}") for n in range(60)]
    rows += [
        (None, text.upper()),
        (3, None),
        (2, ""),
        (10, generate_text(2, 50)),
        *[(5, generate_text(3, 50))] * 3,
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 5, 10, 10]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []
