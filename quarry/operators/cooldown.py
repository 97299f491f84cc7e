"""The alert cooldown of many keys at once, in slices that are worked on apart.

A key's state is the time of its last sent alert, or none. Whatever happens in
one slice of time turns an incoming state into an outgoing one, and this map is
small: an incoming state only decides which of the alerts in the slice's first
cooldown is the first to be sent, and the rest follows from there. So

1. each slice works out its map by itself,
2. the maps of a key are applied in order of time, which gives every slice its
   incoming state, from one short row for each slice, and
3. each slice marks its own events.

A key that alerts without end is thus spread over as many tasks as it has days,
and no task needs more of it than one day. All keys of a batch are handled by
the same array operations: alerts point to the next one that would be sent after
them, and following these pointers takes at most a day's worth of cooldowns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.casts import epoch_micros
from quarry.session import ship_package

DAY_US = 86_400_000_000
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


class Slices:
    """Events of whole slices in order, with pointers between the alerts of a segment.

    A segment ends with a clearing event or with its slice; only the first
    segment of a slice, its *opening*, depends on the incoming state.
    """

    def __init__(self, slice_id: np.ndarray, at: np.ndarray, clear: np.ndarray, cooldown: int):
        n = len(at)
        new = np.ones(n, bool)
        new[1:] = slice_id[1:] != slice_id[:-1]
        self.first_rows = np.flatnonzero(new)
        self.slice = np.cumsum(new) - 1
        after_clear = np.append(False, clear[:-1]) if n else new
        self.segment = np.cumsum(new | after_clear) - 1
        self.opening = self.segment == self.segment[self.first_rows][self.slice] if n else new
        self.at, self.clear, self.cooldown = at, clear, cooldown
        self.alerts = np.flatnonzero(~clear)
        segment, self.times = self.segment[self.alerts], at[self.alerts]
        # Places on one line on which segments lie further apart than any wait reaches.
        self.stride = DAY_US + cooldown + 1
        self.line = segment * self.stride + self.times % DAY_US
        follow = np.maximum(np.searchsorted(self.line, self.line + cooldown), np.arange(len(self.line)) + 1)
        ends = np.append(segment, -1)[np.minimum(follow, len(segment))] != segment
        self.follow = np.where(ends, len(segment), follow)
        self.segment_starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])) if len(segment) else segment

    def last_sent(self, alerts: np.ndarray) -> np.ndarray:
        """The last alert sent in each one's segment if the given alerts are sent."""
        while True:
            follow = self.follow[alerts]
            more = follow < len(self.follow)
            if not more.any():
                return alerts
            alerts = np.where(more, follow, alerts)

    def sent(self, incoming: np.ndarray) -> np.ndarray:
        """Which alerts are sent, given each slice's incoming state (-1 for none)."""
        first = self.segment_starts
        state = incoming[self.slice[self.alerts[first]]]
        waits = self.opening[self.alerts[first]] & (state >= 0)
        # An incoming state is no later than the slice's start, so its wait ends within a cooldown of that.
        day = self.times[first] // DAY_US * DAY_US
        due = self.segment[self.alerts[first]] * self.stride + np.maximum(state + self.cooldown - day, 0)
        begin = np.where(waits, np.searchsorted(self.line, due), first)
        segment = self.segment[self.alerts]
        begin = begin[np.append(segment, -1)[begin] == segment[first]]
        marks = np.zeros(len(self.alerts), bool)
        while len(begin):
            marks[begin] = True
            begin = self.follow[begin]
            begin = begin[begin < len(marks)]
        return marks

    def maps(self) -> pd.DataFrame:
        """The state map of every slice.

        ``fixed`` says that a clear makes the outgoing state ``last`` (-1: none)
        whatever comes in. Otherwise the first of ``starts`` that is a cooldown
        after the incoming state leads to the state at the same place of ``ends``.
        """
        slices = len(self.first_rows)
        fixed = np.zeros(slices, bool)
        fixed[self.slice[self.clear]] = True
        last = np.full(slices, -1, np.int64)
        final = np.append(self.first_rows[1:], len(self.at)) - 1
        starts = self.segment_starts
        of = self.slice[self.alerts[starts]]
        closing = self.segment[self.alerts[starts]] == self.segment[final][of]
        # A segment that ends with a clear leaves no state.
        closing &= ~self.clear[final][of]
        last[of[closing]] = self.times[self.last_sent(starts[closing])]

        free = self.slice[self.alerts]
        head = starts[np.searchsorted(of, free)] if len(starts) else free
        within = self.times < self.times[head] + self.cooldown
        reach = np.append(False, within[:-1] & (free[1:] == free[:-1])) if len(free) else within
        distinct = np.append(True, self.line[1:] != self.line[:-1]) if len(free) else within
        chosen = np.flatnonzero((within | reach) & distinct & ~fixed[free])
        ends = self.times[self.last_sent(chosen)]
        cuts = np.searchsorted(free[chosen], np.arange(1, slices))
        return pd.DataFrame({
            "fixed": fixed, "last": last,
            "starts": pd.Series(np.split(self.times[chosen], cuts), dtype=object),
            "ends": pd.Series(np.split(ends, cuts), dtype=object),
        })


def outgoing(state: int, cooldown: int, fixed: bool, last: int, starts: Sequence[int], ends: Sequence[int]) -> int:
    """The state after a slice whose map is given; -1 stands for none."""
    if fixed:
        return last
    place = bisect_left(starts, state + cooldown) if state >= 0 else 0
    return int(ends[place]) if place < len(starts) else state


def whole_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` cut between slices only, told apart by ``_slice``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["_slice"].to_numpy()
        start = int(np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))[-1])
        if held and held[-1]["_slice"].iloc[-1] == ids[0] and start == 0:
            held.append(batch)
            continue
        complete = pd.concat([*held, batch.iloc[:start]], ignore_index=True)
        if len(complete):
            yield complete
        held = [batch.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def cooldown_marks(events: DataFrame, keys: Sequence[str], ts: str, order_id: str, is_clear: str, cooldown_minutes: int) -> DataFrame:
    """``events`` with ``sent`` and ``alerted_at``, by each key's cooldown.

    ``events`` holds alerting events and, where ``is_clear`` is true, clearing
    ones. ``sent`` tells whether an alert is sent. ``alerted_at`` is the last
    alert sent before a clear, null where there was none since the clear before.
    Times are without time zone and not before 1970.
    """
    ship_package(events.sparkSession)
    cooldown = cooldown_minutes * 60_000_000
    rows = events.withColumns({"_at": epoch_micros(F.col(ts)), "_day": F.to_date(ts)}).withColumn("_slice", F.xxhash64(*keys, "_day"))
    order = [*keys, "_day", ts, order_id]
    key_fields = [events.schema[k] for k in keys]
    day = T.StructField("_day", T.DateType())
    columns = events.columns

    def slices_of(frame: pd.DataFrame) -> Slices:
        return Slices(frame["_slice"].to_numpy(), frame["_at"].to_numpy(), frame[is_clear].to_numpy(bool), cooldown)

    def maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_slices(batches):
            slices = slices_of(frame)
            names = frame.loc[slices.first_rows, [*keys, "_day"]].reset_index(drop=True)
            yield pd.concat([names, slices.maps()], axis=1)

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, -1
        for batch in batches:
            incoming = []
            for name, *change in zip(batch["_key"], batch["fixed"], batch["last"], batch["starts"], batch["ends"]):
                if name != key:
                    key, state = name, -1
                incoming.append(state)
                state = outgoing(state, cooldown, *change)
            yield batch[[*keys, "_day"]].assign(_state=incoming)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_slices(batches):
            slices = slices_of(frame)
            incoming = frame["_state"].to_numpy()[slices.first_rows]
            sent = np.zeros(len(frame), bool)
            sent[slices.alerts] = slices.sent(incoming)
            latest = np.maximum.accumulate(np.where(sent, np.arange(len(frame)), -1))
            known = (latest >= 0) & (slices.segment[latest] == slices.segment)
            state = np.where(known, slices.at[latest], np.where(slices.opening, incoming[slices.slice], -1))
            alerted = pd.Series(state, dtype="Int64").mask(~slices.clear | (state < 0))
            yield frame[columns].assign(sent=sent, _alerted=alerted)

    map_schema = T.StructType([*key_fields, day]).add("fixed", "boolean").add("last", "long").add(
        "starts", T.ArrayType(T.LongType())).add("ends", T.ArrayType(T.LongType()))
    by_slice = rows.select(*order, "_at", "_slice", is_clear).repartition(*keys, "_day").sortWithinPartitions(*order)
    changes = by_slice.mapInPandas(maps, map_schema).withColumn("_key", F.xxhash64(*keys))
    states = changes.repartition(*keys).sortWithinPartitions(*keys, "_day").mapInPandas(
        chain, T.StructType([*key_fields, day]).add("_state", "long"))
    # Null keys are keys like any other.
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"s.{k}")) for k in [*keys, "_day"]]
    with_state = rows.alias("e").join(states.alias("s"), same).select("e.*", "s._state").repartition(*keys, "_day").sortWithinPartitions(*order)
    marked_schema = T.StructType([*events.schema.fields]).add("sent", "boolean").add("_alerted", "long")
    marked = with_state.mapInPandas(mark, marked_schema)
    return marked.withColumn("alerted_at", F.expr(f"timestampadd(MICROSECOND, _alerted, {EPOCH})")).drop("_alerted")
