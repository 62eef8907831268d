"""Work that stays bounded per task, and counts made inside rows, against plain ways to get the same."""

import tracemalloc

import numpy as np
import pandas as pd
from lodestar.operators.udf import short_frames

# Made-up documents, some of them empty or one word long.
TEXTS = ["a b a b c", "b", "", None, "a a a", "c b a b"]


def test_long_frames_are_cut():
    parts = list(short_frames([pd.DataFrame({"x": range(70)}), pd.DataFrame({"x": []})], 32))
    assert [len(part) for part in parts] == [32, 32, 6] and list(pd.concat(parts)["x"]) == list(range(70))
