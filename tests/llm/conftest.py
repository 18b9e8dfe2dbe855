import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: copies, near copies, an empty and a null text, a
    long one, and columns whose names the jobs also use."""
    base = " ".join(f"word{k} stone{k % 7}" for k in range(60))
    rows = [(1, base), (2, base.upper()), (3, base.replace("word30", "other")), (4, " ".join(f"x{k}" for k in range(90))),
            (5, ""), (6, None), (7, "two words"), (8, "two  words\n"), (9, "Grüße, d'été! 12 " * 3000), (10, "one\x1ctwo \x00 end"),
            (11, base[:500] + " <|endoftext|> " + base[500:])]
    return spark.createDataFrame([(i, t, "s", 0.5, "r") for i, t in rows],
                                 "doc_id long, text string, row string, score double, part string")
