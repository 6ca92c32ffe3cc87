import datetime as dt

import pytest

from tessera.plans import messages as mg
from tests.compare import assert_same


def test_phrases_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(mg.message_phrases(spark, d), mg.MESSAGE_PHRASES_SQL, d)


def test_phrase_neighbours(spark):
    # Made-up messages: a stop word between two words keeps them apart.
    texts = ["thank you much", "ha ha ha", None, "", "one"] + ["New York"] * 20 + ["new", "york", "other words here"] * 3
    found = {r["phrase"]: r["count"] for r in mg.phrases(spark.createDataFrame([(t,) for t in texts], "text string"), 0.0).collect()}
    assert found["ha ha"] == 2 and found["new york"] == 20 and "thank much" not in found
    assert mg.phrases(spark.createDataFrame([("ha ha",)], "text string"), 0.0).count() == 0
