import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import image as IM
from quarry.plans import images
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["nearest_visual_word", "visual_word_histograms", "clustering_cost",
                                  "match_descriptors"])
def test_image_jobs_sql(spark, sf001, name):
    assert_same(getattr(images, name)(spark, sf001), sf001, getattr(images, name.upper() + "_SQL"), digits=4)


def test_vector_lines_round_trip(spark, sf001, scratch):
    valid = IM.valid_descriptors(spark.read.parquet(f"{sf001}/image_descriptors.parquet"))
    names = IM.labels(valid)
    lines = IM.vector_lines(valid, names)
    lines.select("line").write.text(f"{scratch}/lines")
    back = IM.parse_vector_lines(spark.read.text(f"{scratch}/lines")).collect()
    want = {(float(names.index(r.label)), tuple(r.descriptor)) for r in valid.collect()}
    assert {(r.label, tuple(r.descriptor)) for r in back} == want
    assert all(r.line.endswith(" ") and r.line.split(",")[0].endswith(".0") for r in lines.collect())


def test_split_stable_and_disjoint(spark, sf001):
    valid = IM.valid_descriptors(spark.read.parquet(f"{sf001}/image_descriptors.parquet"))
    a = {r.image_id: r.split for r in IM.split_images(valid).collect()}
    b = {r.image_id: r.split for r in IM.split_images(valid.repartition(3)).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}


def test_match_brute_force(spark, sf001):
    valid = IM.valid_descriptors(spark.read.parquet(f"{sf001}/image_descriptors.parquet")).toPandas()
    got = {(r.image_a, r.keypoint_a): (r.image_b, r.keypoint_b, round(r.distance, 6))
           for r in images.match_descriptors(spark, sf001).collect()}
    by_label = {}
    for img, lab in valid[["image_id", "label"]].drop_duplicates().itertuples(index=False):
        by_label.setdefault(lab, []).append(img)
    want = {}
    for imgs in by_label.values():
        imgs = sorted(imgs)
        for a, b in zip(imgs, imgs[1:]):
            ra = valid[valid.image_id == a]
            rb = valid[valid.image_id == b].sort_values("keypoint_no")
            xb = np.stack(rb.descriptor.to_numpy()).astype(float)
            for kp, d in zip(ra.keypoint_no, ra.descriptor):
                dist = np.sqrt(((xb - np.asarray(d, float)) ** 2).sum(1))
                j = int(np.argmin(dist))
                want[(a, kp)] = (b, int(rb.keypoint_no.iloc[j]), round(float(dist[j]), 6))
    assert got == want


def test_vector_lines_keep_negative_zero(spark, scratch):
    # A made-up descriptor for the test, holding a negative zero.
    import math
    df = spark.createDataFrame([(1, 0, "/x/dish/1.jpg", [-0.0, 2.5, 255.0])],
                               "image_id long, keypoint_no int, path string, descriptor array<float>")
    valid = IM.valid_descriptors(df)
    lines = IM.vector_lines(valid, ["dish"])
    assert lines.first().line == "0.0,-0.0 2.5 255.0 "
    lines.select("line").write.text(f"{scratch}/neg")
    back = IM.parse_vector_lines(spark.read.text(f"{scratch}/neg")).first()
    assert math.copysign(1.0, back.descriptor[0]) == -1.0 and back.descriptor[1:] == [2.5, 255.0]


def test_saved_histograms_serve_without_the_descriptors(spark, sf001, monkeypatch):
    want = sorted(tuple(r) for r in images.rank_image_tags(spark, sf001).collect())

    valid_descriptors = IM.valid_descriptors
    fails = F.udf(lambda _: 1 // 0, "string")
    monkeypatch.setattr(IM, "valid_descriptors", lambda rows: valid_descriptors(rows).withColumn("label", fails("label")))
    assert sorted(tuple(r) for r in images.rank_image_tags(spark, sf001).collect()) == want


def test_payload_numbers_are_read_once(spark):
    from quarry.streaming.images import decode_payload_lines, encode_payload

    images = spark.createDataFrame([(7, [[1.0, 2.5], [3.0, -4.0]])], "image_id long, descriptors array<array<float>>")
    found = decode_payload_lines(encode_payload(images))
    assert [tuple(r) for r in found.orderBy("keypoint_no").collect()] == [(7, 0, [1.0, 2.5]), (7, 1, [3.0, -4.0])]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("as float)") == 1
