import random

from reelhouse.operators.ids import assign_ids


def test_dense_ids_in_key_order_nulls_first(spark):
    random.seed(7)
    keys = [(f"k{random.randint(0, 10**6):07d}", random.choice([None, "x", "y"])) for _ in range(3000)]
    keys = list(dict.fromkeys(keys)) + [(None, None), (None, "a")]
    df = spark.createDataFrame(keys, "a string, b string")
    out = assign_ids(df, ["a", "b"], "id", start=100, partitions=7).collect()
    expected = sorted(keys, key=lambda k: tuple((v is not None, v or "") for v in k))
    got = sorted(out, key=lambda r: r.id)
    assert [r.id for r in got] == list(range(101, 101 + len(keys)))
    assert [(r.a, r.b) for r in got] == expected
