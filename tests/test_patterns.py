"""A bad pattern is told apart from other failures."""

import pytest
from pyspark.sql import functions as F

from ferry.sources import listing


def test_only_patterns_are_blamed(spark):
    dirs = spark.createDataFrame([("a", "["), ("b", None)], "dir_path string, pattern string")
    with pytest.raises(ValueError, match="does not compile"):
        listing.check_patterns(dirs)
    listing.check_patterns(dirs.where("dir_path = 'b'"))
    with pytest.raises(Exception, match="lost table") as failed:
        listing.check_patterns(dirs.withColumn("pattern", F.raise_error(F.lit("lost table")).cast("string")))
    assert not isinstance(failed.value, ValueError)
