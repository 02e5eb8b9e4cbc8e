import pytest
from quarry.plans import ratings
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["ratings_ingest", "latest_ratings", "rating_summary", "rating_split",
                                  "positive_ratings", "mean_rating_baseline", "unrated_candidates",
                                  "restaurant_catalog", "recommend_by_segment"])
def test_rating_jobs_sql(spark, sf001, name):
    sql = getattr(ratings, name.upper() + "_SQL")
    assert_same(getattr(ratings, name)(spark, sf001), sf001, sql)
