"""Stretches of text that repeat a phrase over and over, found in a grammar of the words.

A run is a stretch of words with a period: words that far apart are identical, and
the stretch holds the period at least twice. Re-Pair turns the word ids of many
texts at once into a grammar: pairs that occur often become rules, then pairs of
rules, until each stretch is one symbol. Equal passages get the same rules, and the
runs across the middle of a rule's text are looked for once, at its first
occurrence, and carried over to all others. A run that a rule's text cuts off is
part of one that a larger rule holds whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.word_hashes import mix, text_slices

#: Fewest words of a run.
LEAST_LENGTH = 12
#: Every word of a run lies in a window of so many words that occurs again in the run.
WINDOW = LEAST_LENGTH // 2

RUNS_SCHEMA = "doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``starts`` to ``stops``, and which range each is from."""
    sizes = np.maximum(stops - starts, 0)
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes), owner


class Names:
    """Numbers for all substrings whose lengths are powers of two, equal for equal ones."""

    def __init__(self, text: np.ndarray, longest: int):
        self.levels = [text]
        while 2 ** len(self.levels) <= longest:
            half = self.levels[-1].astype(np.int64)
            step = 2 ** (len(self.levels) - 1)
            if len(half) <= step:
                break
            self.levels.append(np.unique(half[:-step] << 32 | half[step:], return_inverse=True)[1].astype(np.int32))

    def common(self, a: np.ndarray, b: np.ndarray, forwards: bool) -> np.ndarray:
        """How many words agree from the places ``a`` and ``b`` on, or before them."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, size = self.levels[level], 1 << level
            x, y = (a + length, b + length) if forwards else (a - length - size, b - length - size)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
            length += (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])) * size
        return length


def runs_across(names: Names, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Columns (number of the range, start, length, period) of the runs across ``middle`` in each range ``low`` to ``high``."""
    text, longest = names.levels[0], (high - low) // 2
    # A run holds the period at least twice, so it lies on both sides of one of the middle's two words by one period.
    right, of_right = ranges(middle, np.minimum(high, middle + longest))
    same = text[right] == text[middle[of_right] - 1]
    right, of_right = right[same], of_right[same]
    left, of_left = ranges(np.maximum(low, middle - longest), middle)
    same = text[left] == text[middle[of_left]]
    left, of_left = left[same], of_left[same]
    owner = np.concatenate([of_right, of_left])
    first = np.concatenate([middle[of_right] - 1, left])
    second = np.concatenate([right, middle[of_left]])
    period = second - first
    before = np.minimum(names.common(first, second, False), first - low[owner])
    after = np.minimum(names.common(first, second, True), high[owner] - second)
    length = before + after + period
    good = length >= np.maximum(LEAST_LENGTH, 2 * period)
    return np.stack([owner, first - before, length, period])[:, good]


def grammar_runs(text: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Columns (start, length, period) of all runs of ``text``; none reaches over the places ``breaks``, the last of them its end."""
    names = Names(text, int(np.diff(breaks, prepend=-1).max()))
    symbols, place = text.astype(np.int64), np.arange(len(text))
    closed = np.zeros(len(text), bool)
    closed[breaks] = True
    rules, found = 2 * len(text), []
    while True:
        pairs = np.flatnonzero(~closed[:-1] & ~closed[1:])
        if not len(pairs):
            break
        different, pair, uses = np.unique(symbols[pairs] << 32 | symbols[pairs + 1], return_inverse=True, return_counts=True)
        # Frequent pairs first, by powers of two; among equals each place decides by itself, alike for equal surroundings.
        order = np.log2(uses).astype(np.uint64) << np.uint64(56) | mix(different.astype(np.uint64)) >> np.uint64(8)
        weight = np.zeros(len(symbols) + 1, np.uint64)
        weight[pairs] = order[pair] + np.uint64(1)
        best = (weight[pairs] >= weight[pairs + 1]) & (weight[pairs] >= weight[pairs - 1])
        chosen = pairs[best]
        first = np.diff(chosen, prepend=-2) > 1
        odd = (chosen - chosen[first][np.cumsum(first) - 1]) % 2 == 1
        chosen, pair = chosen[~odd], pair[best][~odd]

        _, example, rule = np.unique(pair, return_index=True, return_inverse=True)
        low, middle, high = place[chosen], place[chosen + 1], place[chosen + 2]
        large = np.flatnonzero((high - low)[example] >= LEAST_LENGTH)
        if len(large):
            known = example[large]
            owner, start, length, period = runs_across(names, low[known], middle[known], high[known])
            # From the rule's first occurrence to all.
            users = np.argsort(rule, kind="stable")
            bounds = np.searchsorted(rule[users], np.stack([large[owner], large[owner] + 1]))
            user, run = ranges(*bounds)
            shift = low[users[user]] - low[known[owner]][run]
            found.append(np.stack([start[run] + shift, length[run], period[run]]))

        symbols[chosen] = rules + rule
        rules += len(example)
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, place, closed = symbols[keep], place[keep], closed[keep]
    return whole_runs(np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64))


def whole_runs(runs: np.ndarray) -> np.ndarray:
    """The ``runs`` that aren't part of another with their period, each with its smallest period, by start and period."""
    start, length, period = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    reach = period * (1 + (start + length).max(initial=0)) + start + length
    kept = np.ones(len(start), bool)
    kept[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, length, period = start[kept], length[kept], period[kept]
    order = np.lexsort((period, length, start))
    runs = np.stack([start, length, period])[:, order]
    kept = np.ones(len(order), bool)
    kept[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    runs = runs[:, kept]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def repetitive_parts(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the parts of texts start and stop that can hold runs: those covered by windows that occur again in their text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(owner[: 1 - WINDOW] == owner[WINDOW - 1 :]) if len(words) >= WINDOW else np.zeros(0, np.int64)
    window = mix(owner[starts].astype(np.uint64))
    for i in range(WINDOW):
        window = mix(window + words[starts + i].astype(np.uint64))
    order = np.argsort(window)
    again = window[order][1:] == window[order][:-1]
    again = starts[np.union1d(order[1:][again], order[:-1][again])]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, again, 1)
    np.add.at(depth, again + WINDOW, -1)
    covered = np.cumsum(depth)[:-1] > 0
    begins, ends = covered.copy(), covered.copy()
    inside = owner[1:] == owner[:-1]
    begins[1:] &= ~(covered[:-1] & inside)
    ends[:-1] &= ~(covered[1:] & inside)
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = ends - begins >= LEAST_LENGTH
    return begins[long], ends[long]


def text_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Columns (start, length, period) of all runs in the texts whose word ids lie between ``bounds``, by start and period."""
    begins, ends = repetitive_parts(words, bounds)
    if not len(begins):
        return np.zeros((3, 0), np.int64)
    # One place more for each part, with a symbol of its own.
    places, part = ranges(begins, ends + 1)
    breaks = np.cumsum(ends - begins + 1) - 1
    text = np.unique(words[np.minimum(places, len(words) - 1)], return_inverse=True)[1].astype(np.int32)
    text[breaks] = len(text) + np.arange(len(breaks))
    runs = grammar_runs(text, breaks)
    runs[0] = places[runs[0]]
    return runs


def periodic_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed``: each text's runs by start and period, and its words without their repetitions.

    Words are what lies between spaces, tabs and line ends, numbered from 0. A run
    has at least :data:`LEAST_LENGTH` words and its smallest period twice, and no
    neighbouring word continues it. ``collapsed`` joins the words by one space and
    keeps of each run only the first period. One row per input row, whatever its
    id; a NULL text counts as empty.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch, 1):
                content = data.tobytes()
                split = [content[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                bounds = np.cumsum([0, *map(len, split)])
                number: defaultdict[bytes, int] = defaultdict(count().__next__)
                words = np.fromiter((number[w] for words in split for w in words), np.int64, int(bounds[-1]))
                start, length, period = text_runs(words, bounds)

                owner = np.searchsorted(bounds, start, "right") - 1
                again = np.zeros(len(words) + 1, np.int64)
                np.add.at(again, start + period, 1)
                np.add.at(again, start + length, -1)
                again = np.cumsum(again) > 0
                for i in np.unique(owner).tolist():
                    split[i] = [w for w, drop in zip(split[i], again[bounds[i] : bounds[i + 1]].tolist(), strict=True) if not drop]
                values = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], fields=list(struct))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(split) + 1)), pa.int32()), values)
                collapsed = pa.array(map(b" ".join, split), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(split)), lists, collapsed], ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(find, RUNS_SCHEMA.format(id_type=rows.schema["doc_id"].dataType.simpleString()))


def run_report(documents: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    # The longest run, of equals that with the smallest start, then period.
    key = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"], r["period"]))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(documents).withColumn("longest", F.array_min(key))
    start, length, period = F.col("longest.start"), -F.col("longest.shortness"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
