"""All credentials in these tests are synthetic, built from a seeded random generator or plain letters."""

import math
import random
import string

import numpy as np

from kerbline.llm.automata import infer_format, encode_token

BASE62 = string.ascii_letters + string.digits


def generate_token(seed: int, length: int, alphabet: str = BASE62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_merges_compatible_states_into_loop():
    rng = random.Random(1)
    automaton = infer_format(
        "id-" + generate_token(seed, 1 + int(rng.expovariate(0.1)), "0123456789")
        for seed in range(400)
    )
    assert len(automaton.successors) <= 6
    assert math.isfinite(automaton.log_likelihood(encode_token("id-" + "7" * 500)))
    assert np.allclose(np.exp(automaton.log_chances).sum(axis=1), 1)


def test_preserves_prefixes_and_fixed_lengths_and_merges_common_suffixes():
    automaton = infer_format(
        ("zq_", "zq-demo.")[seed % 2] + generate_token(seed, 20) for seed in range(200)
    )
    assert len(automaton.successors) == len("zq-demo.") + 20 + 1

    def score(text: str) -> float:
        return automaton.log_likelihood(encode_token(text))

    valid_score = score("zq_" + generate_token(999, 20))
    assert (
        valid_score
        > max(
            score("ab_" + generate_token(999, 20)),
            score("zq_" + generate_token(999, 19)),
            score("zq_" + generate_token(999, 21)),
        )
        + 5
    )
