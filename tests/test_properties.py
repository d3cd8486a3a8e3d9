"""Properties checked on generated inputs against brute-force Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import watermark as wm

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

readings = st.lists(
    st.tuples(
        st.integers(min_value=-20_000, max_value=60_000),  # event time, ms (before and after the epoch)
        st.integers(min_value=0, max_value=5),  # arrival second; ties are broken by seq
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows):
    data = [(i + 1, "s", t, 1.0, None, BASE + dt.timedelta(seconds=a)) for i, (t, a) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, sensor_id string, ts_ms bigint, temperature double, level int, "
                                       "arrived_at timestamp")


def _brute_force(rows, delay, size):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], i + 1))
    seen, late = None, {}
    for i in order:
        t = rows[i][0]
        start = t - (t % size)
        w = None if seen is None else seen - delay - 1
        late[i + 1] = w is not None and start + size - 1 <= w
        seen = t if seen is None else max(seen, t)
    return late


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings, buckets=st.integers(min_value=1, max_value=6))
def test_late_flags_match_brute_force(spark, rows, buckets):
    got = wm.lateness(_frame(spark, rows), ["arrived_at", "seq"], "ts_ms", size_ms=5000, delay_ms=3000,
                      buckets=buckets)
    flags = {r.seq: r.is_late for r in got.select("seq", "is_late").collect()}
    assert flags == _brute_force(rows, 3000, 5000)
    assert len(flags) == len(rows)


def _simulate(rows, hold, rule):
    """Replay one key's readings in (time, seq) order with real timers."""
    end = max(t for t, _, _ in rows)
    alerts, last, due, armed_at, opened = [], None, None, None, False
    for t, _, level in sorted(rows, key=lambda r: (r[0], r[1])):
        if due is not None and due <= t:  # a due timer fires before the row is handled
            alerts.append((armed_at, due))
            due = None
        rise = last is None or level > last
        drop = last is not None and level < last
        if rule == "toggle":
            if rise:
                if armed_at is not None:  # the next rise disarms, fired or not
                    armed_at, due = None, None
                else:
                    armed_at, due = t, t + hold
        else:
            if drop:
                armed_at, due, opened = None, None, False
            elif rise and not opened:
                armed_at, due, opened = t, t + hold, True
        last = level
    if due is not None and due <= end:
        alerts.append((armed_at, due))
    return alerts


levels = st.lists(
    st.tuples(st.integers(min_value=0, max_value=40_000), st.integers(min_value=0, max_value=3)),
    min_size=1,
    max_size=30,
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=levels, chunk_ms=st.sampled_from([1_000, 7_000, 3_600_000]), rule=st.sampled_from(["toggle", "no_drop"]))
def test_alerts_match_timer_simulation(spark, rows, chunk_ms, rule):
    from pyspark.sql import functions as F

    from sluice.operators import alerts

    data = [(i + 1, "s", t, lv) for i, (t, lv) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, sensor_id string, ts_ms bigint, level int")
    end = F.lit(max(t for t, _ in rows)).cast("bigint")
    run = alerts.toggle_alerts if rule == "toggle" else alerts.no_drop_alerts
    got = sorted((r.armed_at, r.fired_at) for r in run(df, "sensor_id", ["ts_ms", "seq"], "level", hold_ms=10_000,
                                                        clock_end=end, chunk_ms=chunk_ms).collect())
    expected = sorted(_simulate([(t, i + 1, lv) for i, (t, lv) in enumerate(rows)], 10_000, rule))
    assert got == expected


changes = st.lists(
    st.tuples(
        st.sampled_from(["c", "u", "d"]),
        st.integers(min_value=1, max_value=4),  # key before the change
        st.integers(min_value=1, max_value=4),  # key after the change (updates may move a row)
        st.sampled_from(["a", "b", " B ", ""]),
        st.booleans(),  # delivered twice
    ),
    max_size=25,
)


def _replay(snapshot, log, deletes):
    """Apply the snapshot and then each change in log order to a dict."""
    state = {k: (name, True) for k, name in snapshot}
    for op, before, after, name in log:
        if op == "c":
            state[after] = (name, True)
        elif op == "u":
            if before != after:  # the old key keeps its before image, or is hidden with deletes applied
                state[before] = (f"was-{before}", not deletes)
            state[after] = (name, True)
        elif deletes:
            state[before] = (state.get(before, (None, True))[0], False)
        else:  # a key that only a delete tells of keeps the image from before it
            state.setdefault(before, (f"was-{before}", True))
    return {k: v[0] for k, v in state.items() if v[1]}


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes, seed=st.integers(min_value=0, max_value=10))
def test_keyed_states_match_replay(spark, log, seed):
    import random

    from sluice.operators import cdc

    snapshot = [(1, "s1"), (2, "s2")]
    rows = []
    for pos, (op, before, after, name, twice) in enumerate(log, start=1):
        before_img = (before, f"was-{before}", None) if op in ("u", "d") else (None, None, None)
        after_img = (after, name, None) if op in ("c", "u") else (None, None, None)
        env = (*before_img, *after_img, "test", "order", "log.000001", pos, 0, op, 1000 + pos)
        rows.extend([env, env] if twice else [env])
    random.Random(seed).shuffle(rows)  # storage order is not log order
    schema = ("before_id bigint, before_product_name string, before_create_time bigint, after_id bigint, "
              "after_product_name string, after_create_time bigint, source_db string, source_table string, "
              "source_file string, source_pos bigint, source_row int, op string, ts_ms bigint")
    snap = spark.createDataFrame([(k, n, None) for k, n in snapshot], "id bigint, product_name string, "
                                                                       "create_time timestamp_ntz")
    log_rows = [(op, b, a, n) for op, b, a, n, _ in log]
    for distinct in (True, False):
        feed = cdc.order_feed(snap, spark.createDataFrame(rows, schema), distinct)
        upsert = {r.id: r.product_name for r in cdc.upsert_state(feed).collect()}
        signed = {r.id: r.product_name for r in cdc.delete_sign_state(feed).where("delete_sign = 0").collect()}
        assert upsert == _replay(snapshot, log_rows, deletes=False)
        assert signed == _replay(snapshot, log_rows, deletes=True)


temps = st.lists(
    st.tuples(st.integers(min_value=0, max_value=20_000), st.sampled_from([1.0, 2.0, 3.0, float("nan")])),
    min_size=1,
    max_size=30,
)


def _runs(rows, n=3):
    ordered = sorted(((t, i + 1, v) for i, (t, v) in enumerate(rows)))
    qualifying, prev = [], None
    for t, seq, v in ordered:
        if prev is not None and prev == prev and v == v and v >= prev:
            qualifying.append(seq)
        prev = v
    return sorted(qualifying[i:i + n] for i in range(len(qualifying) - n + 1))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=temps, chunk_ms=st.sampled_from([1, 1_000, 3_600_000]))
def test_rising_runs_match_brute_force(spark, rows, chunk_ms):
    from sluice.operators import patterns

    data = [(i + 1, "s", t, v) for i, (t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, sensor_id string, ts_ms bigint, temperature double")
    got = patterns.rising_runs(df, "sensor_id", ["ts_ms", "seq"], "temperature", ["seq"], chunk_ms=chunk_ms)
    assert sorted(r.seqs for r in got.collect()) == _runs(rows)
