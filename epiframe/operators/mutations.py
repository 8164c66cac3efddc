"""Table mutations on a non-transactional format.

Each mutation is a DataFrame -> DataFrame function whose result the caller
writes to a new path (writers refuse a destination overlapping the inputs).
There is no ACID guarantee on plain Parquet: readers switch to the new path
once it is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.defaults import AUDIT_COLUMNS, DEFAULT_SOURCE, DEFAULT_USER, LONG_COLUMNS
from epiframe.functions.dates import day_text
from epiframe.functions.numeric import nan_to_null
from epiframe.functions.text import normalize_key
from epiframe.operators.joins import split_by_key
from epiframe.operators.partitions import dealt_by_key
from epiframe.operators.stamping import load_time_column

MERGE_KEY = ("location_key", "date", "indicator")
STORED_COLUMNS = LONG_COLUMNS + AUDIT_COLUMNS


def update_rows(df: DataFrame, predicate: Column, assignments: dict,
                run_time: dt.datetime | None = None, stamp: str = "updated_at") -> DataFrame:
    """Rows where `predicate` is true get `assignments` and `stamp` = run time
    (one value for the run); rows where it is false or NULL are unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    t = load_time_column(run_time)
    # The predicate is evaluated once, against the input values.
    tagged = df.withColumn("_hit", hit)
    changes = {c: F.when(F.col("_hit"), e).otherwise(F.col(c)) for c, e in assignments.items()}
    changes[stamp] = F.when(F.col("_hit"), t).otherwise(F.col(stamp))
    return tagged.withColumns(changes).select(*df.columns)


def delete_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where `predicate` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def latest_changes(changes: DataFrame, key=MERGE_KEY, ts: str = "changed_at") -> DataFrame:
    """One winning change per key (NULL keys equal): latest `ts`, then the
    largest value with NULL lowest. A partial aggregate, so repeated keys
    collapse before the exchange."""
    payload = F.struct(F.col(ts).alias("ts"), F.col("value").alias("value"),
                       F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude"))
    w = changes.groupBy(*key).agg(F.max(payload).alias("_w"))
    return w.select(*key, F.col("_w.latitude").alias("latitude"), F.col("_w.longitude").alias("longitude"),
                    F.col("_w.value").alias("value"), F.col("_w.ts").alias(ts))


def upsert(facts: DataFrame, changes: DataFrame, next_record_id: int, user_id: str = DEFAULT_USER,
           source: str = DEFAULT_SOURCE, key=MERGE_KEY, ts: str = "changed_at",
           broadcast_max_rows: int | None = None) -> DataFrame:
    """Merge a correction batch into the stored facts by key (NULL equals NULL).

    Matched stored rows (all of them, repeats included) take the winner's
    coordinates and value with updated_at = changed_at; unmatched stored rows
    stay; winners without a stored row become new rows stamped with
    changed_at, the given user and source, and fresh record ids starting at
    `next_record_id` (unique, not consecutive). Re-running the same batch on
    the result changes nothing.

    When the batch's winners fit the broadcast bound, every join broadcasts
    them (or the matched keys, which are fewer), so the fact table is never
    shuffled and a key holding a large share of the facts costs no straggler
    task. Larger batches use a full outer join on the key with those stored
    rows that may have a winner; the others pass without a shuffle.
    """
    from epiframe.defaults import BROADCAST_MAX_ROWS
    win = latest_changes(changes, key, ts).select(
        *[F.col(k).alias(f"_c_{k}") for k in key],
        F.col("latitude").alias("_c_lat"), F.col("longitude").alias("_c_lon"),
        F.col("value").alias("_c_value"), F.col(ts).alias("_c_ts"), F.lit(True).alias("_c_hit"))

    def on(left_prefix: str, right_prefix: str):
        cond = None
        for k in key:
            c = F.col(f"{left_prefix}{k}").eqNullSafe(F.col(f"{right_prefix}{k}"))
            cond = c if cond is None else cond & c
        return cond

    bound = BROADCAST_MAX_ROWS if broadcast_max_rows is None else broadcast_max_rows
    small = win.limit(bound + 1).count() <= bound
    types = dict(facts.dtypes)
    if small:
        bwin = F.broadcast(win)
        updated = facts.join(bwin, on("", "_c_"), "left")
        matched_keys = (facts.select(*key).join(bwin, on("", "_c_"), "left_semi")
                        .dropDuplicates().select(*[F.col(k).alias(f"_m_{k}") for k in key]))
        new_rows = win.join(F.broadcast(matched_keys), on("_c_", "_m_"), "left_anti")
        old = _merged_columns(updated, facts.columns, key, stored=True, user_id=user_id, source=source,
                              next_id=next_record_id)
        add = _merged_columns(new_rows, facts.columns, key, stored=False, user_id=user_id, source=source,
                              next_id=next_record_id)
        return old.select(*[F.col(c).cast(types[c]) for c in facts.columns]).unionByName(
            add.select(*[F.col(c).cast(types[c]) for c in facts.columns]))
    near, far = split_by_key(facts, key, changes.select(*[F.col(k).cast(types[k]) for k in key]), key, changes.count())
    j = near.withColumn("_f_hit", F.lit(True)).join(win, on("", "_c_"), "full_outer")
    out = _merged_columns(j, facts.columns, key, stored=None, user_id=user_id, source=source,
                          next_id=next_record_id)
    return out.select(*[F.col(c).cast(types[c]) for c in facts.columns]).unionByName(far)


def _merged_columns(j: DataFrame, columns, key, stored, user_id, source, next_id) -> DataFrame:
    """Output columns of a merge from a joined frame. `stored` is True when
    every row is a stored row, False when every row is a new winner, and None
    when a full outer join mixes both (told apart by `_f_hit`)."""
    if stored is None:
        is_stored = F.col("_f_hit").isNotNull()
    else:
        is_stored = F.lit(bool(stored))
    matched = is_stored & F.col("_c_hit").isNotNull()
    keep = is_stored & ~matched
    new = ~is_stored
    out = {
        **{k: F.when(new, F.col(f"_c_{k}")).otherwise(F.col(k)) if stored is not False
           else F.col(f"_c_{k}") for k in key},
        "latitude": F.when(keep, F.col("latitude")).otherwise(F.col("_c_lat")) if stored is not False
        else F.col("_c_lat"),
        "longitude": F.when(keep, F.col("longitude")).otherwise(F.col("_c_lon")) if stored is not False
        else F.col("_c_lon"),
        "value": F.when(keep, F.col("value")).otherwise(F.col("_c_value")) if stored is not False
        else F.col("_c_value"),
        "created_at": F.when(new, F.col("_c_ts")).otherwise(F.col("created_at")) if stored is not False
        else F.col("_c_ts"),
        "updated_at": F.when(keep, F.col("updated_at")).otherwise(F.col("_c_ts")) if stored is not False
        else F.col("_c_ts"),
        "commit_dt": F.when(new, F.col("_c_ts")).otherwise(F.col("commit_dt")) if stored is not False
        else F.col("_c_ts"),
        "record_id": (F.when(new, F.lit(next_id) + F.monotonically_increasing_id())
                      .otherwise(F.col("record_id"))) if stored is not False
        else F.lit(next_id) + F.monotonically_increasing_id(),
        "user_id": F.when(new, F.lit(user_id)).otherwise(F.col("user_id")) if stored is not False
        else F.lit(user_id),
        "source": F.when(new, F.lit(source)).otherwise(F.col("source")) if stored is not False
        else F.lit(source),
    }
    return j.select(*[out[c].alias(c) for c in columns])


def next_record_id(facts: DataFrame) -> int:
    """One more than the largest record id (0 for an empty table)."""
    m = facts.agg(F.max("record_id")).collect()[0][0]
    return 0 if m is None else int(m) + 1


def compact_latest(facts: DataFrame, together=MERGE_KEY) -> DataFrame:
    """One row per canonical (location_key, date, indicator), NULL keys kept as
    their own group: the row from the latest load (created_at), then the
    largest record_id, then the largest value (NULL lowest). Keys are
    trimmed and lower-cased, dates written back as yyyy-MM-dd, NaN is NULL.

    `together` names those of the three keys by which the rows are shuffled: a
    later step that groups by these alone needs no shuffle of its own."""
    f = facts.select(normalize_key(F.col("location_key")).alias("location_key"),
                     day_text(F.col("date")).alias("date"), "indicator", "latitude", "longitude",
                     nan_to_null(F.col("value")).alias("value"), "created_at", "record_id")
    order = F.struct("created_at", "record_id", "value", "latitude", "longitude")
    w = dealt_by_key(f, *together).groupBy("location_key", "date", "indicator").agg(F.max(order).alias("_k"))
    return w.select("location_key", "date", "indicator", F.col("_k.latitude").alias("latitude"),
                    F.col("_k.longitude").alias("longitude"), F.col("_k.value").alias("value"),
                    F.col("_k.created_at").alias("created_at"), F.col("_k.record_id").alias("record_id"))


def append_with_new_columns(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of both, matched by name; columns either side lacks are NULL and
    existing columns keep the table's types."""
    types = dict(table.dtypes)
    cast_batch = batch.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                                for c in batch.columns])
    return table.unionByName(cast_batch, allowMissingColumns=True)
