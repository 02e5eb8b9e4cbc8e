import os

from pyspark.sql import functions as F

from quarry.operators import image as IM
from quarry.sources import readers as RD
from quarry.sources import sinks as SK


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_ratings_and_items(spark, scratch):
    # Made-up rating and catalogue lines for the test.
    _write(f"{scratch}/r.dat", "0::1::4.5::1400000000\n1::2::3::1400000003\nbad line\n")
    _write(f"{scratch}/i.dat", "1::Blue Diner: Main St::Pizza| Vegan ||\n2::Cafe::\n")
    r = RD.read_ratings(spark, f"{scratch}/r.dat").collect()
    assert (r[0].user_id, r[0].item_id, r[0].rating, r[0].ts) == (0, 1, 4.5, 1400000000)
    items = {x.item_id: (x.name, x.tags) for x in RD.read_items(spark, f"{scratch}/i.dat").collect()}
    assert items == {1: ("Blue Diner: Main St", ["Pizza", "Vegan"]), 2: ("Cafe", [])}


def test_adjacency_and_vectors(spark, scratch):
    # Made-up lines for the test.
    _write(f"{scratch}/adj.txt", "1 2 3\n2  1\t\n")
    adj = {r.user_id: r.friends for r in RD.read_adjacency(spark, f"{scratch}/adj.txt").collect()}
    assert adj == {1: "2 3", 2: "1"}
    _write(f"{scratch}/v.txt", "3.0,1.0 2.5 0.0 \n")
    v = RD.read_vectors(spark, f"{scratch}/v.txt").first()
    assert v.label == 3.0 and v.features == [1.0, 2.5, 0.0]


def test_corpus_and_media(spark, scratch):
    # Made-up files for the test.
    _write(f"{scratch}/corpus/train/Movies/1.txt", "a film\nline two")
    _write(f"{scratch}/media/drum/a.wav", "RIFF")
    c = RD.read_corpus(spark, f"{scratch}/corpus/*/*/*.txt").first()
    assert c.path.endswith("train/Movies/1.txt") and c.text == "a film\nline two"
    m = RD.read_media(spark, f"{scratch}/media", "*.wav").first()
    assert m.label == "drum" and bytes(m.content) == b"RIFF"


def test_sensor_csv(spark, scratch):
    # Made-up sensor records for the test, one with a corrupted timestamp.
    _write(f"{scratch}/hr.csv", '"72","20260302_120000"\n"0","2026030_1200"\n')
    rows = RD.read_sensor_log(spark, f"{scratch}/hr.csv", "heart_rate").collect()
    assert rows[0].ts is not None and rows[1].ts is None


def test_delimited_and_label_folders(spark, scratch):
    # Made-up rows for the test.
    df = spark.createDataFrame([("a;b", "x", 1), ("c", "y", 2)], "name string, tag string, n int")
    SK.write_delimited(df, f"{scratch}/out", sep=";", header=True, partition_by=["tag"], quote_all=True)
    back = spark.read.option("sep", ";").option("header", True).csv(f"{scratch}/out")
    assert sorted((r.name, r.tag) for r in back.collect()) == [("a;b", "x"), ("c", "y")]
    assert {"_SUCCESS", "tag=x", "tag=y"} <= set(os.listdir(f"{scratch}/out"))


def test_materialize_requires_success(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    SK.materialize(spark, f"{scratch}/stage", build)
    SK.materialize(spark, f"{scratch}/stage", build)
    assert len(calls) == 1
    os.makedirs(f"{scratch}/partial")
    spark.range(2).write.parquet(f"{scratch}/partial/data")
    assert not SK.completed(spark, f"{scratch}/partial")


def test_keyed_merge_is_batch_independent(spark, scratch):
    # Made-up ratings for the test.
    from quarry.operators.ratings import latest_ratings
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (2, 1, 5.0, 5)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    SK.keyed_merge(spark, f"{scratch}/t", df.limit(0).unionByName(spark.createDataFrame(rows[:2], df.schema)),
                   latest_ratings)
    merged = SK.keyed_merge(spark, f"{scratch}/t", spark.createDataFrame(rows[2:], df.schema), latest_ratings)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in latest_ratings(df).collect())


def test_outbox_is_idempotent(spark, scratch):
    # A made-up notification for the test.
    msg = spark.createDataFrame([("#a (2 tweets)",)], "message string")
    SK.write_outbox(spark, msg, f"{scratch}/outbox", 7)
    SK.write_outbox(spark, msg, f"{scratch}/outbox", 7)
    assert spark.read.text(f"{scratch}/outbox").count() == 1


def test_vector_sink_round_trip(spark, scratch):
    # A made-up descriptor for the test.
    df = spark.createDataFrame([(1, 0, "/x/dish/1.jpg", [1.0, 2.5])], "image_id long, keypoint_no int, path string, "
                               "descriptor array<float>").withColumn("label", F.lit("dish"))
    SK.write_lines(IM.vector_lines(df, ["animal", "dish"]), f"{scratch}/vec")
    back = RD.read_vectors(spark, f"{scratch}/vec").first()
    assert back.label == 1.0 and back.features == [1.0, 2.5]
