"""Property tests: reshaping sizes, idempotence, independence from
partitioning and round trips, over small generated tables."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiframe.operators import mutations as M
from epiframe.operators.reshape import unpivot_wide, wide_to_long

SCHEMA = ("location_key string, date string, latitude double, longitude double, "
          "a double, b string, c double")

keys = st.sampled_from(["k1", " K1", "k2", None, "NA"])
texts = st.one_of(st.none(), st.sampled_from(["1", " 2 ", "x", "1e3", "1,0", ""]))
nums = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))
rows = st.lists(st.tuples(keys, st.sampled_from(["2023-01-01", "2023-1-1"]),
                          st.sampled_from([1.0, 2.5, None]), st.just(3.0), nums, texts, nums),
                min_size=0, max_size=12)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(rows)
def test_melt_yields_rows_times_measures(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    assert unpivot_wide(df).count() == len(data) * 3


@FAST
@given(rows)
def test_transform_is_idempotent_and_partition_independent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = wide_to_long(df)
    again = once.dropDuplicates()
    spread = wide_to_long(df.repartition(5))
    assert once.count() == again.count() == spread.count()
    assert once.exceptAll(spread).count() == 0


@FAST
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["d1", "d2"]),
                          st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-5, 5)),
                          st.integers(0, 3)), min_size=1, max_size=10))
def test_merge_is_idempotent(spark, changes):
    import datetime as dt
    facts = spark.createDataFrame(
        [("a", "d1", 1.0, 1.0, "x", 1.0, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), 0,
          dt.datetime(2023, 1, 1), "u", "s")],
        "location_key string, date string, latitude double, longitude double, indicator string, "
        "value double, created_at timestamp, updated_at timestamp, record_id long, commit_dt timestamp, "
        "user_id string, source string")
    batch = spark.createDataFrame(
        [(k, d, 2.0, 2.0, i, None if v is None else float(v), dt.datetime(2023, 2, 1 + h))
         for k, d, i, v, h in changes],
        "location_key string, date string, latitude double, longitude double, indicator string, "
        "value double, changed_at timestamp")
    once = M.upsert(facts, batch, M.next_record_id(facts)).cache()
    twice = M.upsert(once, batch, M.next_record_id(once))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("record_id").distinct().count() == once.count()


@FAST
@given(st.lists(st.text(alphabet=string.printable + "éü€", max_size=30), min_size=1, max_size=8))
def test_decrypt_inverts_encrypt(spark, texts):
    from epiframe.operators import crypto as C
    keyring = spark.createDataFrame([("k1", bytes(range(16)), "active"), ("k2", bytes(range(32)), "retired")],
                                    "key_id string, key binary, status string")
    df = spark.createDataFrame(list(enumerate(texts)), "id long, sensitive_data string")
    enc = C.encrypt_column(df, keyring, F.lit(True), key_id="k2")
    rot = C.rotate_key(enc, keyring, "k2")
    back = {r.id: r.sensitive_data for r in C.decrypt_column(rot, keyring).collect()}
    assert back == dict(enumerate(texts))
