"""Friend suggestions and interests, and ratings from files, against the same results in SQL."""

import collections
import random

import pytest
from quarry.operators.ratings import rating_lines
from quarry.plans import ratings
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (ratings.rating_files_ingest, ratings.RATING_FILES_INGEST_SQL)])
def test_same_as_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_rating_lines(spark, scratch):
    # Made-up lines: well-formed, cut off, with white space, a header and an item under two names.
    lines = [("ratings.dat", " 1 :: 5 :: 4.5 ::100\r"), ("ratings.dat", "1::5::4.5"), ("ratings.dat", "1::5::-1::7::x"), ("ratings.csv", "2, 6 ,3"),
             ("ratings.csv", "2,6,3,9"), ("ratings.csv", "user,item,rating"), ("ratings.dat", "1::5::four::7"), ("profile.txt", "3::5::0::1::no"),
             ("profile.txt", "3::5::2::1::yes"), ("restaurants.dat", "5::Old::A"), ("restaurants.dat", "5:: New: name ::B"), ("restaurants.dat", "5:: ::C"),
             ("other.txt", "1::5::4::7"), ("ratings.dat", None), ("ratings.dat", "99999999999999999999::5::4::7"), (None, "1::5::4::7")]
    spark.createDataFrame([(i, *r) for i, r in enumerate(lines)], "line_id long, file string, line string").write.parquet(f"{scratch}/rating_lines.parquet")
    good, malformed = (df.collect() for df in rating_lines(spark.read.parquet(f"{scratch}/rating_lines.parquet")))
    assert sorted((r.line_id, r.user_id, r.item_id, r.name, r.rating, r.ts) for r in good) == [
        (0, 1, 5, "New: name", 4.5, 100), (2, 1, 5, "New: name", -1.0, 7), (3, 2, 6, None, 3.0, None), (8, 3, 5, "New: name", 2.0, 1)]
    assert sorted(r.line_id for r in malformed) == [1, 4, 5, 6, 11, 12, 13, 14, 15]


def paths_by_hand(friends, targets, known, k, least):
    want = set()
    for user, middles in friends.items():
        n = collections.Counter(t for m in middles for t in targets.get(m, ()) if t not in known.get(user, ()))
        best = sorted(((-c, t) for t, c in n.items() if c >= least))[:k]
        want |= {(user, rank, t, -c) for rank, (c, t) in enumerate(best, 1)}
    return want
