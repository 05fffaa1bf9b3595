import pytest

from instalake.llm.circles import BLOCK_NODES_SETTING
from instalake.session import configured


@pytest.fixture
def in_small_blocks(spark, as_if_huge):
    """Force small groups through the large-group code paths: salting, block splitting and multi-round union-find."""
    with configured(spark, {BLOCK_NODES_SETTING: "6"}):
        yield
