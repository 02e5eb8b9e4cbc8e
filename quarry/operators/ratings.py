"""Rating operators: validation, upsert, summaries, splits and baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.sizing import maybe_broadcast

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts", "source"]


def with_reject_reason(ratings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add ``reject_reason``: null_rating, rating_out_of_range, unknown_item or null.

    The catalogue side is broadcast only after its size has been checked.
    """
    known = maybe_broadcast(restaurants.select("item_id").distinct().withColumn("_known", F.lit(True)))
    joined = ratings.join(known, "item_id", "left")
    reason = (F.when(F.col("rating").isNull(), "null_rating")
              .when(~F.col("rating").between(1.0, 5.0), "rating_out_of_range")
              .when(F.col("_known").isNull(), "unknown_item"))
    return joined.withColumn("reject_reason", reason).drop("_known")


def valid_ratings(ratings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Valid rows as a bag (repeats and re-ratings kept), columns unchanged."""
    checked = with_reject_reason(ratings, restaurants)
    return checked.where(F.col("reject_reason").isNull()).select(*RATING_COLUMNS)


def quarantined_ratings(ratings: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Invalid rows with their rejection reason."""
    checked = with_reject_reason(ratings, restaurants)
    return checked.where(F.col("reject_reason").isNotNull()).select(*RATING_COLUMNS, "reject_reason")


def latest_ratings(valid: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): greatest ts, then greater rating.

    The rule is associative, so merging a new batch into a previous result
    gives the same table as computing over all rows at once.
    """
    order = F.struct("ts", "rating")
    picked = valid.groupBy("user_id", "item_id").agg(F.max_by(F.struct("rating", "ts"), order).alias("p"))
    return picked.select("user_id", "item_id", "p.rating", "p.ts")


def rating_summary(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, distinct users and distinct items, overall or per ``by`` group."""
    aggs = [F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items")]
    return ratings.groupBy(*by).agg(*aggs) if by else ratings.agg(*aggs)


def split_column(ts="ts", source="source"):
    """train / validation / test by the last digit of ts; profile rows train."""
    d = F.pmod(F.col(ts), F.lit(10))
    return (F.when(F.col(source) == "profile", "train")
            .when(d <= 5, "train").when(d <= 7, "validation").otherwise("test"))


def with_split(valid: DataFrame) -> DataFrame:
    """Valid ratings with their train/validation/test split."""
    return valid.withColumn("split", split_column())


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows, users and items per split, every split listed."""
    sizes = split.groupBy("split").agg(F.count(F.lit(1)).alias("n_ratings"),
                                       F.count_distinct("user_id").alias("n_users"),
                                       F.count_distinct("item_id").alias("n_items"))
    names = split.sparkSession.createDataFrame([("train",), ("validation",), ("test",)], "split string")
    return names.join(sizes, "split", "left").select(
        "split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_ratings", "n_users", "n_items")])


def positive_ratings(ratings: DataFrame, source: str = "profile") -> DataFrame:
    """Profile ratings above zero; an empty result is an error."""
    kept = ratings.where((F.col("source") == F.lit(source)) & (F.col("rating") > 0)) \
        .select("user_id", "item_id", "rating", "ts")
    if kept.isEmpty():
        raise ValueError(f"no positive ratings with source {source!r}")
    return kept


def mean_baseline(split: DataFrame) -> DataFrame:
    """Mean train+validation rating and the RMSE of predicting it on test rows."""
    mean = split.where(F.col("split") != "test").agg(F.avg("rating")).first()[0]
    test = split.where(F.col("split") == "test")
    m = F.lit(mean).cast("double")
    return test.agg(m.alias("mean_rating"),
                    F.sqrt(F.avg(F.pow(m - F.col("rating"), 2))).alias("baseline_rmse"),
                    F.count(F.lit(1)).alias("n_test"))


def unrated_candidates(ratings: DataFrame, restaurants: DataFrame, user_id: int) -> DataFrame:
    """Restaurants the user has never rated (any row, any rating value)."""
    rated = ratings.where(F.col("user_id") == F.lit(user_id)).select("item_id")
    return restaurants.join(rated, "item_id", "left_anti").select("item_id", "name")


def restaurant_catalog(restaurants: DataFrame) -> DataFrame:
    """Tags text split on '|', trimmed, empty pieces dropped; null gives []."""
    pieces = F.transform(F.split(F.coalesce(F.col("tags"), F.lit("")), r"\|", -1), strip_ws)
    return restaurants.select("item_id", "name", F.filter(pieces, lambda t: t != "").alias("tags"))


def add_ratings(ratings: DataFrame, extra: DataFrame) -> DataFrame:
    """Bag union of two rating tables (repeats kept), matched by column name."""
    return ratings.unionByName(extra.select(*ratings.columns))


def _field(separator: str, i: int) -> Column:
    """Field ``i`` of a line, without white space around it; null if there is none."""
    return F.get(F.transform(F.split("line", separator, -1), lambda f: F.regexp_replace(f, r"^[ \t\r\n]+|[ \t\r\n]+$", "")), F.lit(i))


def _whole(text: Column) -> Column:
    """ASCII digits as a 64-bit number; null if they are anything else or too large."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings and set-aside lines of delimited files given line by line (line_id, file, line).

    ``ratings.dat`` and ``profile.txt`` hold user::item::rating::timestamp,
    ``ratings.csv`` user,item,rating and ``restaurants.dat`` item::name.  A rating
    gets the name of its item's last well-formed catalogue line.  From the profile
    only ratings above 0 count.  Set-aside lines are those that are malformed or
    of another file.
    """
    comma, colons = F.col("file") == "ratings.csv", F.col("file").isin("ratings.dat", "profile.txt")

    def either(i: int) -> Column:
        return F.when(comma, _field(",", i)).when(colons, _field("::", i))

    rating = F.when(either(2).rlike(r"^-?[0-9]+(\.[0-9]+)?$"), either(2).try_cast("double"))
    parsed = lines.select("line_id", "file", "line", _whole(either(0)).alias("user_id"), _whole(either(1)).alias("item_id"),
                          rating.alias("rating"), F.when(colons, _whole(_field("::", 3))).alias("ts"),
                          F.when(F.col("file") == "restaurants.dat", _whole(_field("::", 0))).alias("listed"), _field("::", 1).alias("name"),
                          F.size(F.split("line", ",", -1)).alias("n_commas"))
    is_rating = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull() \
        & F.when(comma, F.col("n_commas") == 3).otherwise(F.col("ts").isNotNull())
    is_item = F.col("listed").isNotNull() & (F.length("name") > 0)
    kind = F.when(is_rating, "rating").when(is_item, "item").otherwise("malformed")
    parsed = parsed.withColumn("kind", kind)
    names = parsed.where("kind = 'item'").groupBy(F.col("listed").alias("item_id")).agg(F.max_by("name", "line_id").alias("name"))
    ratings = parsed.where("kind = 'rating' and (file <> 'profile.txt' or rating > 0)").drop("name").join(names, "item_id", "left") \
        .select("line_id", "file", "user_id", "item_id", "name", "rating", "ts")
    return ratings, parsed.where("kind = 'malformed'").select("line_id", "file", "line")
