from __future__ import annotations

from salesmart.session import shared_dir


def test_shared_folder_stays_the_same(spark):
    assert shared_dir(spark) == shared_dir(spark)
