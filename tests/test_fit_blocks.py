"""How players and games are dealt to the blocks of a fit."""

from collections import Counter

import pytest

from playrank.plans.training import AlsSettings, make_als


@pytest.mark.parametrize("ratings", [1_000, 13_000_000, 80_000_000, 2_000_000_000])
def test_games_whose_ids_are_multiples_of_ten_fill_all_blocks(spark, ratings):
    blocks = make_als(AlsSettings(), ratings).getNumItemBlocks()
    held = Counter(app_id % blocks for app_id in range(10, 1_000_000, 10))
    assert len(held) == blocks > 1 and max(held.values()) <= min(held.values()) + 1


def test_vectors_are_sent_to_few_blocks(spark):
    small, large, huge = (make_als(AlsSettings(), n) for n in (1_300_000, 80_000_000, 2_000_000_000))
    assert small.getNumItemBlocks() == large.getNumItemBlocks() <= 4
    assert huge.getNumItemBlocks() >= 2_000_000_000 / 40_000_000
    assert make_als(AlsSettings(user_blocks=2, item_blocks=5), 1_000).getNumItemBlocks() == 5
