import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, shiftleft

from kerbline.llm.gray_index import gray_rank
from kerbline.llm.simhash_dedup import dedup_simhash, group_fingerprints, simhash
from tests.llm.samples import (
    DOCS_SCHEMA,
    find_connected_components,
    plain_simhash,
    signed,
    words,
)
from tests.support import assert_rows_equal


def test_fingerprints_match_reference_implementation(scattered):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "Ünï code\x1f x\x0by z",
        "a " * 9,
    ]
    texts.append(" ".join(words(900, 1)))
    result = scattered(enumerate(texts)).select("doc_id", simhash("text"))
    assert_rows_equal(result, enumerate(map(plain_simhash, texts)))


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes_df = spark.range(64).select(shiftleft("id", 58).alias("code"))
    sorted_codes = [
        row.code for row in codes_df.orderBy(gray_rank(col("code"))).collect()
    ]
    assert sorted_codes == [signed((rank ^ rank >> 1) << 58) for rank in range(64)]


@pytest.mark.parametrize("block_size", [23, None])
def test_components_match_brute_force(scattered, block_size):
    rng = random.Random(1)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(120))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 6)))
        )
    fingerprints += fingerprints[-1:] * 250
    rng.shuffle(fingerprints)
    pairs = combinations(range(len(fingerprints)), 2)
    component_ids = find_connected_components(
        range(len(fingerprints)),
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    fingerprints_df = scattered(
        enumerate(map(signed, fingerprints)), "id bigint, fingerprint bigint"
    )
    assert_rows_equal(
        group_fingerprints(fingerprints_df, 3, block_size).select("id", "component_id"),
        component_ids.items(),
    )


def test_edge_cases(table):
    long_text = " ".join(words(150_000, 1))
    dissimilar_text = " ".join(words(1000, 1) + words(9000, 2))
    cases = [
        (4, long_text, 3),
        (3, f"{long_text.upper()} tail", 3),
        (5, dissimilar_text, 5),
        (7, "", 6),
        (6, None, 6),
        (None, "", None),
    ]
    docs_df = table([*cases, cases[2]], DOCS_SCHEMA).selectExpr(
        "*", "'x' AS fingerprint", "'y' AS component"
    )
    result = dedup_simhash(docs_df).select(
        "doc_id", "component_id", "kept", "component"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, component_id, doc_id and doc_id == component_id, "y")
            for doc_id, _, component_id in cases
        ],
    )


def test_empty_input(table):
    assert dedup_simhash(table([], DOCS_SCHEMA)).collect() == []
