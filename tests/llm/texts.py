"""Test helpers for generating and randomly editing synthetic text."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]
# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
row_key size rank score count kept recipe group identity words spans mentions toxic wording
set_id fingerprint component_id n_links tokens shard length piece ids start end _salt _hot
""".split()


def sample_words(rng: random.Random, length: int, vocabulary=VOCABULARY) -> list[str]:
    return rng.choices(vocabulary, k=length)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = sample_words(rng, n_added)
    return words


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})
