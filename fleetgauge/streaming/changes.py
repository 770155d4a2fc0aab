"""Keyed stream state whose results can be corrected: every output row is added or withdrawn.

Samples may arrive late.  An operator here keeps each source's rows of the
last ``lateness`` as state, works out its results with and without the new
rows, and emits the difference: ``change`` is +1 for a row that now holds and
-1 for one that no longer does.  ``standing`` gives the rows that hold, and sums
weighted by ``change`` stay right without it.  State is written for the sources
of a batch only, and rows older than the lateness leave it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.operators import deltas
from fleetgauge.plans.report import indicators_for_names
from fleetgauge.schema import MetricSchema

STATE = "state string"
PAIRS = "source_id string, id long, at long, before long, late boolean, sample string, earlier string, change int"
LATENESS = 2 * 86400
ROW = ["at", "id", "late", "sample"]
NEVER = np.iinfo("int64").min
CHUNK = 10_000


def standing(changes: DataFrame) -> DataFrame:
    """The rows added more often than withdrawn."""
    rows = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*rows).agg(F.sum("change").alias("_times")).where("_times > 0").drop("_times")


def difference(before: Iterable[tuple], after: Iterable[tuple]) -> Iterator[tuple]:
    """What was withdrawn and added, each with its sign; neither side has a row twice, and only ``before`` is held."""
    gone = set(before)
    for row in after:
        if row in gone:
            gone.remove(row)
        else:
            yield (*row, 1)
    yield from ((*row, -1) for row in gone)


def pairs_between(source: str, rows: pd.DataFrame, later: np.ndarray, change: int) -> Iterator[pd.DataFrame]:
    """The rows at the positions ``later``, each with the one before it, some thousand at a time."""
    for start in range(0, len(later), CHUNK):
        at = later[start:start + CHUNK]
        now, previous = rows.iloc[at].reset_index(drop=True), rows.iloc[at - 1].reset_index(drop=True)
        yield pd.DataFrame({
            "source_id": source, "id": now["id"], "at": now["at"], "before": previous["at"], "late": now["late"],
            "sample": now["sample"], "earlier": previous["sample"], "change": change})


def pairing(metrics: list[str], lateness: int) -> Callable:
    """The state function that pairs samples with the one before them.

    A sample is the JSON of its values, each named by its place in
    ``metrics``; the state has the names, as other metrics may be asked for
    after a restart.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        saved = json.loads(state.get[0]) if state.exists else {"metrics": metrics, "rows": []}
        kept = pd.DataFrame(saved["rows"], columns=ROW).astype({"at": "int64", "id": "int64", "late": "bool"})
        if saved["metrics"] != metrics:
            kept["sample"] = [renamed(sample, saved["metrics"], metrics) for sample in kept["sample"]]
        new = pd.concat([batch[["at", "id", "sample"]] for batch in batches]).sort_values(["id", "at"], kind="stable")
        newest = new["at"].cummax().shift(fill_value=NEVER)
        if len(kept):
            newest = newest.clip(lower=kept["at"].iloc[-1])
        new["late"] = new["at"] <= newest
        if len(kept):
            new = new[new["at"] > kept["at"].iloc[0]]
        kept["place"], new["place"] = np.arange(len(kept)), -2
        rows = pd.concat([kept, new]).sort_values(["at", "id"], kind="stable").drop_duplicates("at")
        place = rows["place"].to_numpy()
        same = (place[1:] > 0) & (place[1:] == place[:-1] + 1)  # both samples of the pair were neighbours before
        gone = np.setdiff1d(np.arange(1, len(kept)), place[1:][same])
        at = rows["at"].to_numpy()
        start = np.searchsorted(at, at[-1] - lateness * 1_000_000, side="right")  # one older row stays as predecessor
        state.update((json.dumps({"metrics": metrics, "rows": rows[ROW].iloc[max(start - 1, 0):].values.tolist()}),))
        yield from pairs_between(key[0], kept, gone, -1)
        yield from pairs_between(key[0], rows, np.flatnonzero(~same) + 1, 1)

    return update


def renamed(sample: str, old: list[str], new: list[str]) -> str:
    """A sample's values under their places in ``new``."""
    values = {old[int(place)]: value for place, value in json.loads(sample).items()}
    return json.dumps({str(i): values[m] for i, m in enumerate(new) if m in values})


def paired_changes(samples: DataFrame, metrics: list[str], lateness: int = LATENESS) -> DataFrame:
    """Samples of a stream with ``prev_ts`` and ``prev_<m>``, as ``deltas.pair_samples`` gives them, plus ``late`` and ``change``.

    Of samples with one source and time, that with the least id counts.
    ``late`` marks a sample that came after one of the same or a later time.
    Samples older than the state reaches back are left to a refresh from the
    store.
    """
    packed = samples.where("source_id IS NOT NULL AND ts IS NOT NULL").select(
        "source_id", "id", F.unix_micros("ts").alias("at"), F.to_json(F.struct(*(F.col(m).alias(str(i)) for i, m in enumerate(metrics)))).alias("sample"))
    pairs = packed.groupBy("source_id").applyInPandasWithState(pairing(metrics, lateness), PAIRS, STATE, "append", GroupStateTimeout.NoTimeout)
    row = T.StructType([T.StructField(str(i), samples.schema[m].dataType) for i, m in enumerate(metrics)])
    pairs = pairs.select("*", F.from_json("sample", row).alias("now"), F.from_json("earlier", row).alias("prev"))
    return pairs.select(
        "source_id", "id", F.timestamp_micros("at").alias("ts"), F.timestamp_micros("before").alias("prev_ts"),
        F.floor((F.col("at") - F.col("before")) / 1_000_000).alias("ts_diff_seconds"), "late", "change",
        *(F.col("now")[str(i)].alias(m) for i, m in enumerate(metrics)), *(F.col("prev")[str(i)].alias(f"prev_{m}") for i, m in enumerate(metrics)),
    )


def report_changes(samples: DataFrame, names: set[str], lateness: int = LATENESS) -> DataFrame:
    """The per-sample report that ``names`` need, as a stream of changes."""
    schema = MetricSchema.from_frame(samples)
    diffed, values, indicators = indicators_for_names(schema, names)
    values = list(dict.fromkeys([*diffed, *values]))
    paired = paired_changes(samples, values, lateness)
    rates = deltas.rates_of_pairs(paired, schema, diffed, values, ["late", "change"])
    return rates.select("*", *(c.alias(n) for n, c in indicators.items() if n not in rates.columns))
