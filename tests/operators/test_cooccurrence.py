from collections import Counter
from itertools import combinations

from forecourt.operators.cooccurrence import TILE_SIZE, count_cooccurrences
from tests.support.rows import create_df


def test_counts_are_exact_for_baskets_spanning_zero_one_or_multiple_tiles(spark):
    sizes = [0, 1, 2, 2, TILE_SIZE, TILE_SIZE + 1, 2 * TILE_SIZE + 5]
    baskets = [list(range(size)) for size in sizes] + [list(range(0, 300, 3))]
    counts_df = count_cooccurrences(
        create_df(spark, "items array<int>", [(items,) for items in baskets])
    )
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    assert sorted(counts_df.collect()) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
