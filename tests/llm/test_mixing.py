import random
from collections import Counter
from fractions import Fraction

import pytest

from kerbline.llm.apportionment import sainte_lague
from kerbline.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_pieces,
    word_count,
)
from tests.support import assert_rows_equal

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def apportion_sequentially(votes: list[int], seats: int) -> list[int]:
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
            )
        ] += 1
    return allocated


def test_quotas_match_sequential_apportionment(scattered):
    rng = random.Random(1)
    cases = [
        ([53_000, 24_000, 23_000], 7),
        ([5] * 6, 4),
        ([9], 3),
        ([1, 2], 0),
        ([1000] + [1] * 40, 700),
    ]
    cases += [
        (rng.choices(range(1, 50), k=rng.randrange(1, 20)), rng.randrange(200))
        for _ in range(40)
    ]
    rows = [
        (house_id, *party_votes, seats)
        for house_id, (votes, seats) in enumerate(cases)
        for party_votes in enumerate(votes)
    ]
    quotas_df = sainte_lague(
        scattered(rows, "house int, party int, votes bigint, seats bigint")
    )
    expected = [
        (house_id, *party_quota)
        for house_id, case in enumerate(cases)
        for party_quota in enumerate(apportion_sequentially(*case))
    ]
    assert expected[:3] == [(0, 0, 3), (0, 1, 2), (0, 2, 2)]
    assert_rows_equal(quotas_df.select("house", "party", "quota"), expected)


def test_sources_reach_targets_regardless_of_partitioning(scattered, table):
    sizes = {"hot": 8000, "mid": 1000, "small": 900, None: 100}
    sources = [source for source, size in sizes.items() for _ in range(size // 50)]
    rows = [
        (2 * i + offset, source, (13, 37)[offset])
        for i, source in enumerate(sources)
        for offset in (0, 1)
    ]
    weights = [("hot", 1), ("mid", 0.5), ("small", 2), (None, 5)]
    # The null source hits its cap immediately; redistributing its excess then brings "small" to its cap.
    targets = {None: 300, "small": 2700, "hot": 7000 * 2 / 3, "mid": 7000 / 3}

    options = {"block_size": 10, "shard_size": 1000}
    result = mix_sources(
        scattered(rows, SIZES_SCHEMA), scattered(weights, WEIGHTS_SCHEMA), **options
    ).collect()
    sampled_by_source = Counter()
    for row in result:
        sampled_by_source[row.source] += row.taken
        position_counts = Counter(
            position for piece in row.pieces for position in range(*piece)
        )
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            position_counts.total() == row.taken
            and set(position_counts) <= set(range(row.size))
            and set(position_counts.values()) <= {1, 2, 3}
        )
    assert sampled_by_source == {None: 300, "small": 2700, "hot": 4670, "mid": 2330}
    assert_rows_equal(
        mix_sources(
            table(rows[::-1], SIZES_SCHEMA), table(weights, WEIGHTS_SCHEMA), **options
        ).collect(),
        result,
    )


@pytest.mark.parametrize("size", [10**5, 10**12])
def test_small_source_reaches_target_under_extreme_skew(table, size):
    rows = [(doc_id, "huge", size) for doc_id in range(40)] + [(40, "tiny", 150)]
    mixed_df = mix_sources(
        table(rows, SIZES_SCHEMA), table([("huge", 1), ("tiny", 1)], WEIGHTS_SCHEMA)
    )
    assert_rows_equal(
        mixed_df.groupBy("source").sum("taken"),
        [("huge", 40 * size - 300), ("tiny", 450)],
    )


def test_weights_cycle_in_code_point_order(table):
    docs_df = table(
        [(source,) for source in [None, "é", "b", "B", "b", "😀", "￿"]], "source string"
    )
    assert_rows_equal(
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        zip(["B", "b", "é", "￿", "😀", None], [5, 2, 1] * 2),
    )


def test_edge_cases_and_exploded_pieces(table):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        (1, "a", long_text),
        (2, "a", None),
        (3, "b", ""),
        (4, "c", "x y"),
        (4, "c", "x y"),
        (None, "c", "z"),
    ]
    rows.append((5, "unlisted", "x"))
    docs_df = table(rows, "doc_id bigint, source string, text string").selectExpr(
        "*", "'x' AS taken", "'y' AS shard"
    )
    weights_df = table(
        [("a", 1), ("b", 1), ("c", 1), ("c", 1), ("absent", 9), ("unlisted", None)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df.withColumn("size", word_count("text")),
        weights_df,
        share=0.5,
        block_size=1,
    )
    expected = [(1, 49_988), (2, 0), (3, 0), (4, 6), (4, 6), (None, 3), (5, 0)]
    assert_rows_equal(
        mixed_df.select("doc_id", "taken", "shard"), [(*row, "y") for row in expected]
    )

    pieces = explode_pieces(mixed_df).collect()
    assert all(len(row.text.split()) == row.taken for row in pieces)
    word_counts = Counter(word for row in pieces for word in row.text.split())
    assert (len(word_counts), word_counts["x"], word_counts["y"], word_counts["z"]) == (
        49_988 + 3,
        6,
        6,
        3,
    )


def test_empty_input(table):
    docs_df = table([], SIZES_SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
