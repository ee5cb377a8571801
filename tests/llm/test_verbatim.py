import random

import numpy as np
import pytest

from riskframe.llm.ragged import odd_multipliers
from riskframe.llm.verbatim import find_duplicate_spans
from riskframe.sources.small_tables import create_local_table
from tests.llm import brute_force


@pytest.mark.parametrize(("width", "partitions"), [(11, 1), (12, 7)])
def test_duplicate_spans_match_brute_force_window_scan(spark, width, partitions):
    rng = random.Random(width)
    word_hashes = odd_multipliers(2).view(np.int64).tolist()
    texts = [rng.choices(word_hashes, k=rng.randint(width, 60)) for _ in range(40)]
    texts += [word_hashes * 8, word_hashes * 9, word_hashes[:1] * 40]
    rows = [
        (i // 2, i % 2, -i, 3, 3 + len(words), words) for i, words in enumerate(texts)
    ]
    schema = "rank bigint, tie bigint, text_id bigint, start bigint, end bigint, hashes array<bigint>"
    duplicate_spans = find_duplicate_spans(
        create_local_table(spark, schema, rows).repartition(partitions), width
    ).collect()
    duplicate_positions = {
        (-text_id, position - 3)
        for text_id, start, end in duplicate_spans
        for position in range(start, end)
    }
    assert duplicate_positions == brute_force.find_repeated_word_positions(texts, width)
    assert 0 < len(duplicate_positions) < 0.8 * sum(map(len, texts))
