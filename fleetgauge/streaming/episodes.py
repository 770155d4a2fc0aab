"""Alert episodes and notices as samples stream in, with notices withdrawn when a late sample makes them void.

The state of a source holds each rule's open episode and the report rows of
the last ``lateness``.  A batch replays those rows twice, without and with its
own, and emits what differs (see ``changes``).
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.operators import alerts as A
from fleetgauge.streaming.changes import CHUNK, LATENESS, STATE, difference

EVENTS = (
    "source_id string, kind string, alert_condition_id int, ts_start timestamp, ts timestamp, elapsed_minutes long, "
    "ts_end timestamp, firings long, change int"
)
TIMES = ("ts_start", "ts", "ts_end")
MINUTE = 60_000_000


def replay(opened: dict[int, tuple], rows: Iterable[tuple], rules: dict[int, tuple]) -> Iterator[tuple]:
    """Walk report rows ``(at, fired rules)`` in time order and give everything that happens; ``opened`` follows the open episodes.

    An open episode is its start, last firing, number of firings and whether
    it was notified.  ``rules`` gives each rule's delay in minutes and whether it
    repeats its notice.
    """
    for at, fired in rows:
        fired = [rule for rule in fired if rule in rules]  # a rule may have been switched off since
        for rule in set(opened) - set(fired):
            start, end, firings, notified = opened.pop(rule)
            yield ("episode", rule, start, at, None, end, firings)
            if notified:
                yield ("resolved", rule, start, at, None, None, None)
        for rule in fired:
            start, _, firings, notified = opened.get(rule, (at, at, 0, False))
            elapsed, (delay, repeats) = (at - start + MINUTE // 20) // MINUTE, rules[rule]  # 3 seconds absorb sampling jitter
            due = elapsed >= delay and (repeats or not notified)
            if due:
                yield ("firing", rule, start, at, elapsed, None, None)
            opened[rule] = (start, at, firings + 1, notified or due)
    for rule, (start, end, firings, _) in opened.items():
        yield ("episode", rule, start, None, None, end, firings)


def event_frame(source: str, events: Iterable[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame([(source, *event) for event in events], columns=[column.split()[0] for column in EVENTS.split(", ")])
    for name in TIMES:
        frame[name] = pd.to_datetime(frame[name].astype("Int64"), unit="us", cache=False)
    for name in ("elapsed_minutes", "firings"):
        frame[name] = frame[name].astype("Int64")
    return frame


def tracking(rules: dict[int, tuple], lateness: int) -> Callable:
    """The state function that follows every rule of a source."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        saved = json.loads(state.get[0]) if state.exists else {"opened": {}, "rows": []}
        opened = {int(rule): tuple(episode) for rule, episode in saved["opened"].items()}
        before = [(at, tuple(fired)) for at, fired in saved["rows"]]
        held, parsed = Counter(before), cache(lambda fired: tuple(json.loads(fired)))
        for batch in batches:
            for at, fired, change in zip(batch["at"].tolist(), batch["fired"].tolist(), batch["change"].tolist()):
                held[at, parsed(fired)] += change
        after = sorted(row for row, times in held.items() if times > 0)
        del held
        found = difference(replay(dict(opened), before, rules), replay(dict(opened), after, rules))
        while events := list(islice(found, CHUNK)):
            yield event_frame(key[0], events)
        settled = sum(at <= after[-1][0] - lateness * 1_000_000 for at, _ in after) if after else 0
        for _ in replay(opened, islice(after, settled), rules):
            pass
        state.update((json.dumps({"opened": opened, "rows": after[settled:]}),))

    return update


def alert_changes(report: DataFrame, rules: list[Row], lateness: int = LATENESS) -> DataFrame:
    """Episodes and notices of ``report`` rows (``source_id``, ``ts``, ``fired`` rule ids, ``change``), as a stream of changes.

    ``kind`` is ``episode`` (``ts`` its resolution), ``firing`` or ``resolved``.
    """
    attrs = {int(r["alert_condition_id"]): (r["alert_delay_minutes"], r["repetitive_alert"]) for r in rules}
    rows = report.select("source_id", F.unix_micros("ts").alias("at"), F.to_json("fired").alias("fired"), "change")
    return rows.groupBy("source_id").applyInPandasWithState(tracking(attrs, lateness), EVENTS, STATE, "append", GroupStateTimeout.NoTimeout)


def fired_rules(report: DataFrame, rules: list[Row], hosts: tuple) -> DataFrame:
    """``report`` with ``fired``, the ids of the enabled rules that hold on each row."""
    flagged, ids, _ = A.evaluate_rules(report, rules, None, hosts)
    each = F.array(*(F.when(F.col(A.flag(i)), F.lit(int(i))) for i in ids)).cast("array<int>")
    return flagged.select(*report.columns, F.filter(each, lambda i: i.isNotNull()).alias("fired"))
