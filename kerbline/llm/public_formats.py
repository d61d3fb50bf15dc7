"""Synthetic labelled credentials in publicly documented formats, for corpora with no examples of their own."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.tables import literal_table

# Templates for common access tokens. `{name:count}` expands to `count` random characters from the named alphabet.
TOKEN_TEMPLATES = {
    "aws_temporary": ["ASIA{base32:16}"],
    "github": [
        "ghp_{base62:36}",
        "gho_{base62:36}",
        "ghs_{base62:36}",
        "ghu_{base62:36}",
    ],
    "gitlab": ["glpat-{base62:20}"],
    "google": ["AIza{base62:35}"],
    "npm": ["npm_{base62:36}"],
    "slack": [
        "xoxb-{digits:12}-{digits:12}-{base62:24}",
        "xoxb-{digits:13}-{digits:13}-{base62:24}",
    ],
    "stripe": ["sk_live_{base62:24}", "sk_test_{base62:24}", "rk_live_{base62:24}"],
}

_ALPHABETS = {
    "digits": string.digits,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.digits + string.ascii_letters,
}


def generate_public_examples(
    spark: SparkSession, examples_per_kind: int = 100, seed: int = 1
) -> DataFrame:
    """Generate rows of `kind` and `value`. The values are random and are not real credentials."""
    rng = random.Random(seed)

    def fill_placeholder(match: re.Match) -> str:
        return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))

    templates = [
        (kind, template)
        for kind, variants in TOKEN_TEMPLATES.items()
        for template in rng.choices(variants, k=examples_per_kind)
    ]
    rows = [
        (kind, re.sub(r"\{(\w+):(\d+)}", fill_placeholder, template))
        for kind, template in templates
    ]
    return literal_table(spark, rows, "kind string, value string")
