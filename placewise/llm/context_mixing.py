"""A byte-level language model based on logistic context mixing (Mahoney, 2005).

Each byte is predicted bit by bit. Every context (the previous one to five bytes plus the current
byte's bit prefix) has its own zero and one counters that predict the next bit. A mixer computes a
weighted sum of these predictions' log-odds, with the weight set selected by a gate based on the
counts of the two longest contexts. An adaptive probability map (APM) then refines the result.

Every prediction depends on an *event*: a byte and the five bytes preceding it. The corpus is first
reduced to exact event counts, which are aggregated into a counter table. The mixer and APM are then
trained online on each partition of the events, and the resulting parameters are averaged. When
scoring, the cost in bits of each distinct event is computed once.

Counters and costs are materialized tables that grow with the corpus. The most frequent entries of
each, up to ``MAX_BROADCAST_ENTRIES``, are broadcast; the rest are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from placewise.llm import words as w
from placewise.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    map_text_batches,
    with_text_metrics,
)
from placewise.llm.documents import unique_column_name
from placewise.llm.labelled import sigmoid
from placewise.runtime import scratch_table

HISTORY = 5
ORDERS = np.arange(1, HISTORY + 1, dtype=np.int64)
# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY = b"\xff"

PRIOR_COUNT = 0.2
CONFIDENCE_LEVELS = 8
GATES = CONFIDENCE_LEVELS**2
LOG_ODDS_LIMIT = 12
KNOTS = 2 * LOG_ODDS_LIMIT + 2
MIXER_RATE, MAP_RATE = 0.05, 0.1

EVENTS_PER_STEP = 256
EVENTS_PER_CHUNK = 2048
EVENTS_PER_LEARNER = 250_000
MAX_BROADCAST_ENTRIES = 1 << 20
# Multiples of this unit sum without rounding error, so scores don't depend on summation order.
COST_UNIT = 2.0**-24


def _extract_byte_events(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one event per byte and end-of-text marker, and the number of events per text."""
    lowercased = pc.ascii_lower(column).cast(pa.binary()).fill_null(b"")
    texts = w.TextBuffer(
        pc.binary_join_element_wise(BOUNDARY * HISTORY, lowercased, b""), BOUNDARY
    )
    start_mask = np.ones(len(texts.bytes), bool)
    start_mask[texts.offsets[1:, None] - np.arange(1, HISTORY + 1)] = False
    return texts.packed(start_mask, HISTORY + 1).view(np.int64), texts.sizes - HISTORY


def _extract_contexts(events: np.ndarray) -> np.ndarray:
    """Return context keys, one row per order: the preceding bytes, with the order in high bits."""
    history = events & ((1 << 8 * HISTORY) - 1)
    orders = ORDERS[:, None]
    return history >> 8 * (HISTORY - orders) | orders << 8 * HISTORY


def _extract_bit_decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefix and target bit for each of the 8 bits in each event's byte."""
    byte = (events >> 8 * HISTORY).astype(np.int32)[:, None] | 256
    return (
        byte >> np.arange(8, 0, -1, np.int32),
        byte >> np.arange(7, -1, -1, np.int32) & 1,
    )


def _extract_ngrams(events: np.ndarray) -> np.ndarray:
    """Return n-gram keys, one row per order: each event's context followed by its byte."""
    return _extract_contexts(events) << 8 | events >> 8 * HISTORY


class ContextCounters:
    """In-memory counters for a set of contexts, built from lists of ``(gram, times)`` structs.

    Duplicate n-grams are counted once. N-grams that share a context and bit prefix are contiguous
    when sorted, so each counter is the difference of two prefix sums.
    """

    def __init__(self, ngram_counts: pa.Array | pa.ChunkedArray):
        ngrams, counts = (
            field.to_numpy() for field in pc.list_flatten(ngram_counts).flatten()
        )
        self.grams, first_indices = np.unique(ngrams, return_index=True)
        self._before = np.r_[0, np.cumsum(counts[first_indices])]

    def uses(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's occurrence count, or 0 if it is not in these counters."""
        return self._between(contexts << 8, (contexts + 1) << 8)

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return the observed counts of zeros and ones for each order, event and bit position."""
        ngrams, inverse = np.unique(
            _extract_ngrams(events).ravel(), return_inverse=True
        )
        widths = 1 << np.arange(8, -1, -1)
        starts = ngrams[:, None] & -widths
        prefix_counts = self._between(starts, starts + widths)
        ones = np.where(
            ngrams[:, None] & widths[1:], prefix_counts[:, 1:], -np.diff(prefix_counts)
        )
        bit_counts = np.stack([prefix_counts[:, :-1] - ones, ones], axis=-1)
        return bit_counts[inverse.reshape(HISTORY, -1)]

    def _between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        low, high = (
            self._before[self.grams.searchsorted(bound)] for bound in (start, stop)
        )
        return high - low


@dataclass(frozen=True)
class Mixer:
    """Gated mixer ``weights`` and APM log-odds ``corrections``, as views of one vector."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer with uniform weights and no APM correction."""
        mixer = cls(np.zeros(HISTORY * GATES + 256 * KNOTS, np.float32))
        mixer.weights[:] = 1 / HISTORY
        return mixer

    @property
    def weights(self) -> np.ndarray:
        """Weight matrix with one row per context order and one column per gate."""
        return self.parameters[: HISTORY * GATES].reshape(HISTORY, GATES)

    @property
    def corrections(self) -> np.ndarray:
        """APM corrections, with ``KNOTS`` values per bit prefix."""
        return self.parameters[HISTORY * GATES :]

    def costs(self, events: np.ndarray, bit_counts: np.ndarray) -> np.ndarray:
        """Return the cost in bits of encoding each event's byte, given its contexts' counts."""
        prefixes, targets = _extract_bit_decisions(events)
        inputs, gate = self._inputs(bit_counts)
        refined_logits, *_ = self._refine(self._mix(inputs, gate), prefixes)
        log_loss = np.log1p(np.exp(np.where(targets, -refined_logits, refined_logits)))
        return log_loss.sum(axis=1, dtype=np.float64) / math.log(2)

    def learn(self, batches: Iterable[Sequence[np.ndarray]]) -> bool:
        """Train online on batches of events, event counts and bit counts.

        AdaGrad scales each parameter's step by its accumulated squared gradients, so the same
        learning rates suit any corpus size. Returns false if no update was made, as on empty input.
        """
        rates = Mixer(np.full_like(self.parameters, MAP_RATE))
        grad_sq_sum = 0.0
        rates.weights[:] = MIXER_RATE
        for events, counts, bit_counts in batches:
            gradients = self._slopes(events, counts, bit_counts)
            grad_sq_sum += gradients**2
            self.parameters[:] += (
                rates.parameters * gradients / np.sqrt(grad_sq_sum + 1)
            )
        return np.any(grad_sq_sum)

    def _slopes(
        self, events: np.ndarray, times: np.ndarray, bit_counts: np.ndarray
    ) -> np.ndarray:
        """Compute gradients with leave-one-out counts, so events are predicted as held-out text."""
        prefixes, targets = _extract_bit_decisions(events)
        inputs, gate = self._inputs(bit_counts - np.eye(2, dtype=np.int64)[targets])
        logits = self._mix(inputs, gate)
        refined_logits, knot, fraction = self._refine(logits, prefixes)
        gradients = Mixer(np.zeros(len(self.parameters)))
        residuals = times[:, None] * (targets - sigmoid(logits))
        for weight_gradients, values in zip(gradients.weights, inputs):
            np.add.at(weight_gradients, gate.ravel(), (residuals * values).ravel())
        residuals = times[:, None] * (targets - sigmoid(refined_logits))
        for index, weight in ((knot, 1 - fraction), (knot + 1, fraction)):
            np.add.at(
                gradients.corrections, index.ravel(), (residuals * weight).ravel()
            )
        return gradients.parameters

    @staticmethod
    def _inputs(bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = bit_counts[..., 0].astype(np.float32)
        ones = bit_counts[..., 1].astype(np.float32)
        confidence = np.log2(zeros[-2:] + ones[-2:] + 1) / 2 + 0.5
        confidence = np.minimum(confidence.astype(np.int32), CONFIDENCE_LEVELS - 1)
        log_odds = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        return log_odds, confidence[0] * CONFIDENCE_LEVELS + confidence[1]

    def _mix(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        logits = (inputs * self.weights.take(gate, axis=1)).sum(axis=0)
        return logits.clip(-LOG_ODDS_LIMIT, LOG_ODDS_LIMIT)

    def _refine(self, logits: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply the APM correction for the ``known`` bit prefix, interpolating between knots."""
        floored = np.floor(logits)
        knot = known * KNOTS + floored.astype(np.int32) + LOG_ODDS_LIMIT
        fraction = logits - floored
        low = self.corrections.take(knot)
        high = self.corrections.take(knot + 1)
        return logits + low + fraction * (high - low), knot, fraction


@dataclass(frozen=True)
class CounterTable:
    """Materialized ``rows`` of ``context``, ``uses`` (its count) and ``followers`` (n-gram counts).

    Contexts with a count above ``rare_uses`` are also broadcast as the ``frequent`` counters.
    """

    rows: DataFrame
    rare_uses: int
    frequent: Broadcast

    @classmethod
    def of(cls, events: DataFrame) -> "CounterTable":
        """Aggregate counters for every order from a DataFrame of ``(event, uses)`` counts."""

        def explode_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ngrams = _extract_ngrams(batch["event"].to_numpy())
                counts = batch["uses"].to_numpy()
                yield pa.record_batch(
                    {"gram": ngrams.ravel(), "times": np.tile(counts, HISTORY)}
                )

        ngram_counts = collect_list(struct("gram", "times")).alias("followers")
        counts_df = scratch_table(
            events.mapInArrow(explode_ngrams, "gram long, times long")
            .groupBy("gram")
            .agg(F.sum("times").alias("times"))
            .groupBy(shiftright("gram", 8).alias("context"))
            .agg(F.sum("times").alias("uses"), ngram_counts)
        )
        cutoff = _find_broadcast_cutoff(counts_df, F.size("followers"))
        frequent = counts_df.where(col("uses") > cutoff).select("followers").toArrow()
        return cls(
            counts_df,
            cutoff,
            counts_df.sparkSession.sparkContext.broadcast(ContextCounters(frequent[0])),
        )

    def attach(self, events: DataFrame) -> DataFrame:
        """Join the ``followers`` of non-broadcast contexts onto materialized, distinct events."""
        frequent = self.frequent

        def find_rare_contexts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                event_ids = batch["event"].to_numpy()
                contexts = _extract_contexts(event_ids)
                order, idx = np.nonzero(frequent.value.uses(contexts) == 0)
                yield pa.record_batch(
                    {"event": event_ids[idx], "context": contexts[order, idx]}
                )

        rare_counts_df = (
            events.mapInArrow(find_rare_contexts, "event long, context long")
            .join(self.rows.where(col("uses") <= self.rare_uses), "context")
            .groupBy("event")
            .agg(flatten(collect_list("followers")).alias("followers"))
        )
        limit_arrow_batch_size(events.sparkSession)
        return events.join(rare_counts_df, "event", "left")


@dataclass(frozen=True)
class ContextModel:
    """The ``counters`` for every context seen in training, and the ``mixer`` that combines them."""

    counters: CounterTable
    mixer: Mixer


def fit_context_model(docs: DataFrame, text: str = "text") -> ContextModel:
    """Fit the model on every byte of the ASCII-lowercased texts, including duplicates.

    Counters are exact: contexts never collide, and an unseen context has zero counts.
    A model fitted on no documents assigns 8 bits to every byte.
    """
    events = _count_events(docs, text)
    counters = CounterTable.of(events)
    train_df = counters.attach(events).repartition(
        events.count() // EVENTS_PER_LEARNER + 1, "event"
    )
    return ContextModel(counters, _fit_mixer(train_df, counters.frequent))


def _count_events(docs: DataFrame, text: str) -> DataFrame:
    def count_batch(texts: pa.Array) -> dict:
        events, counts = np.unique(_extract_byte_events(texts)[0], return_counts=True)
        return {"event": events, "uses": counts}

    partial_counts_df = map_text_batches(
        docs.select(text), count_batch, "event long, uses long"
    )
    return scratch_table(
        partial_counts_df.groupBy("event").agg(F.sum("uses").alias("uses"))
    )


def _find_broadcast_cutoff(rows: DataFrame, entries_per_row: Column) -> int:
    """Return a ``uses`` cutoff such that the rows above it fit within ``MAX_BROADCAST_ENTRIES``."""
    histogram = (
        rows.groupBy(length(F.bin("uses"))).agg(F.sum(entries_per_row)).collect()
    )
    total_entries = 0
    for bit_length, num_entries in sorted(histogram, reverse=True):
        if (total_entries := total_entries + num_entries) > MAX_BROADCAST_ENTRIES:
            return (1 << bit_length) - 1
    return 0


def _iter_event_chunks(
    batches: Iterable[pa.RecordBatch], frequent: ContextCounters, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of events, event counts and bit counts from ``CounterTable.attach`` output."""
    for batch in batches:
        rare = ContextCounters(batch["followers"])
        for start in range(0, len(batch), size):
            events, counts = (
                batch[name].slice(start, size).to_numpy() for name in ("event", "uses")
            )
            yield events, counts, frequent.seen(events) + rare.seen(events)


def _fit_mixer(train_df: DataFrame, frequent: Broadcast) -> Mixer:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer.untrained()
        if mixer.learn(_iter_event_chunks(batches, frequent.value, EVENTS_PER_STEP)):
            params = mixer.parameters
            yield pa.record_batch({"at": np.arange(len(params)), "value": params})

    shuffled = train_df.sortWithinPartitions(xxhash64("event"))
    means = (
        shuffled.mapInArrow(train_partition, "at long, value float")
        .groupBy("at")
        .avg("value")
    )
    mixer = Mixer.untrained()
    for index, value in means.collect():
        mixer.parameters[index] = value
    return mixer


@dataclass(frozen=True)
class EventCosts:
    """Per-event costs in bits, split into a ``frequent`` broadcast and a ``rare`` DataFrame.

    Scoring has two steps, so texts dropped between them are never materialized or shuffled.
    """

    frequent: Broadcast
    rare: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, model: ContextModel, text: str = "text"
    ) -> "EventCosts":
        """Compute the cost of each distinct event in ``docs``; only these texts can be scored."""
        mixer = model.mixer
        counters = model.counters.frequent

        def compute_costs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for events, counts, bit_counts in _iter_event_chunks(
                batches, counters.value, EVENTS_PER_CHUNK
            ):
                costs = np.rint(mixer.costs(events, bit_counts) / COST_UNIT) * COST_UNIT
                yield pa.record_batch({"event": events, "uses": counts, "cost": costs})

        events = model.counters.attach(_count_events(docs, text))
        costs_df = scratch_table(
            events.mapInArrow(compute_costs, "event long, uses long, cost double")
        )
        is_frequent = col("uses") > _find_broadcast_cutoff(costs_df, lit(1))
        frequent = costs_df.where(is_frequent).select("event", "cost").toArrow()
        lookup = pd.Series(frequent["cost"].to_numpy(), frequent["event"].to_numpy())
        return cls(
            docs.sparkSession.sparkContext.broadcast(lookup),
            costs_df.where(~is_frequent),
        )

    def look_up(self, docs: DataFrame, rare: str, text: str = "text") -> DataFrame:
        """Sum each text's frequent-event costs into ``bits`` and defer other events to ``rare``."""
        lookup = self.frequent
        length_col = unique_column_name(docs, f"{rare}_length")

        def score_batch(texts: pa.Array) -> dict:
            events, lengths = _extract_byte_events(texts)
            indices = lookup.value.index.get_indexer(events)
            is_rare = indices < 0
            costs = np.zeros(len(events))
            costs[~is_rare] = lookup.value.to_numpy()[indices[~is_rare]]
            rare_events = to_list_array(events[is_rare], w.sum_by_run(is_rare, lengths))
            return {
                "bits": w.sum_by_run(costs, lengths),
                length_col: lengths,
                rare: rare_events,
            }

        schema = f"bits double, {length_col} long, {rare} array<long>"
        pending = struct(col(rare).alias("events"), col(length_col).alias("length"))
        return (
            with_text_metrics(docs, score_batch, schema, text)
            .withColumn(rare, pending)
            .drop(length_col)
        )

    def complete(self, rows: DataFrame, rare: str) -> DataFrame:
        """Add the costs deferred by ``look_up`` to ``bits`` and compute ``bits_per_byte``."""
        row_id_col = unique_column_name(rows, "row")
        rare_bits_col = unique_column_name(rows, "more")
        partial_df = scratch_table(
            rows.withColumn(row_id_col, monotonically_increasing_id())
        )
        rare_costs_df = (
            partial_df.select(row_id_col, explode(col(rare)["events"]).alias("event"))
            .join(self.rare, "event")
            .groupBy(row_id_col)
            .agg(F.sum("cost").alias(rare_bits_col))
        )
        bits = col("bits") + zeroifnull(rare_bits_col)
        scores = {"bits": bits, "bits_per_byte": bits / col(rare)["length"]}
        return (
            partial_df.join(rare_costs_df, row_id_col, "left")
            .withColumns(scores)
            .drop(row_id_col, rare_bits_col, rare)
        )


def score_bits(docs: DataFrame, model: ContextModel, text: str = "text") -> DataFrame:
    """Add ``bits`` and ``bits_per_byte``, the cost of encoding each text under the model.

    The end-of-text marker counts as a byte, and is the only byte of a null or empty text. Scoring
    does not update the model, so identical texts get the same score regardless of position.
    Duplicate rows are preserved.

    Row order is preserved, but rows are materialized and shuffled with all their columns.
    Use ``EventCosts`` directly to drop the text before that step.
    """
    costs = EventCosts.of(docs, model, text)
    rare_col = unique_column_name(docs, "rare")
    order_col = unique_column_name(docs, "place")
    partial_df = costs.look_up(docs, rare_col, text).withColumn(
        order_col, monotonically_increasing_id()
    )
    return costs.complete(partial_df, rare_col).orderBy(order_col).drop(order_col)
