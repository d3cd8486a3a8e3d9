"""The stateful stream processors driven directly through an in-memory
state handle, so their rules can be checked without running a query."""

import pandas as pd
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from sluice.streaming.stateful import LevelChangeProcessor, RiseTimerProcessor


class _Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)

    def clear(self):
        self.value = None


class _Handle:
    def __init__(self):
        self.timers = set()

    def getValueState(self, name, schema, ttl=None):
        return _Value()

    def registerTimer(self, ms):
        self.timers.add(ms)

    def deleteTimer(self, ms):
        self.timers.discard(ms)


def _rows(levels, start_seq=1):
    return [pd.DataFrame({"seq": range(start_seq, start_seq + len(levels)), "level": levels,
                          "arrived_at": pd.to_datetime(range(len(levels)), unit="s"),
                          "ts_ms": range(len(levels))})]


def test_rise_timer_toggles_per_rise():
    proc, handle = RiseTimerProcessor(hold_ms=10_000), _Handle()
    proc.init(handle)
    # First reading rises: arm at 1000, due 11000.
    list(proc.handleInputRows(("s",), iter(_rows([5])), TimerValues(1_000, -1)))
    assert handle.timers == {11_000}
    # A fall and an equal level do nothing; the next rise disarms.
    list(proc.handleInputRows(("s",), iter(_rows([4, 4, 6])), TimerValues(2_000, -1)))
    assert handle.timers == set()
    # Two rises in one batch: disarmed -> armed -> disarmed.
    list(proc.handleInputRows(("s",), iter(_rows([7, 8])), TimerValues(3_000, -1)))
    assert handle.timers == set()
    # Three rises: armed at this batch's time.
    list(proc.handleInputRows(("s",), iter(_rows([9, 10, 11])), TimerValues(4_000, -1)))
    assert handle.timers == {14_000}
    fired = list(proc.handleExpiredTimer(("s",), TimerValues(14_000, -1), ExpiredTimerInfo(14_000)))
    assert fired[0].to_dict("records") == [{"sensor_id": "s", "armed_at": 4_000, "fired_at": 14_000}]


def test_level_tags_against_previous_level():
    proc, handle = LevelChangeProcessor(idle_ms=10_000), _Handle()
    proc.init(handle)
    first = list(proc.handleInputRows(("s",), iter(_rows([3, 3, 1])), TimerValues(-1, -1)))
    second = list(proc.handleInputRows(("s",), iter(_rows([2], start_seq=4)), TimerValues(-1, -1)))
    assert list(first[0]["tag"]) == ["rise", "same", "drop"] and list(second[0]["tag"]) == ["rise"]


def test_a_silent_sensor_is_forgotten_and_starts_afresh():
    proc, handle = LevelChangeProcessor(idle_ms=10_000, forget_ms=60_000), _Handle()
    proc.init(handle)
    list(proc.handleInputRows(("s",), iter(_rows([3])), TimerValues(-1, -1)))
    idle = list(proc.handleExpiredTimer(("s",), TimerValues(-1, 20_000), ExpiredTimerInfo(10_000)))
    assert [df["tag"][0] for df in idle] == ["idle"] and 60_000 in handle.timers and proc.last.exists()
    assert list(proc.handleExpiredTimer(("s",), TimerValues(-1, 70_000), ExpiredTimerInfo(60_000))) == []
    assert not proc.last.exists()
    # Level 1 is below the forgotten 3, but a first reading counts as a rise.
    back = list(proc.handleInputRows(("s",), iter(_rows([1])), TimerValues(-1, -1)))
    assert list(back[0]["tag"]) == ["rise"]
