"""Language identification that allows for several languages in one document.

Each language has a distribution of byte trigrams. A document is a mixture: runs
of a few words each come from one language, and expectation-maximisation finds
the languages' shares. Languages are then taken out as long as that costs less
likelihood than the penalty for keeping them; the largest share left names the
document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.word_hashes import text_slices

UNKNOWN = "und"
#: Hash buckets of trigrams, and labelled documents that each language is learned from on average.
BUCKETS, DOCUMENTS_PER_LANGUAGE = 1 << 15, 2000
#: Words to a run, and rounds of expectation-maximisation after each choice of languages.
RUN_WORDS, ROUNDS = 4, 6

# Digits, punctuation and white space all separate words.
_PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every trigram bucket (columns) in every language (rows)."""

    languages: tuple[str, ...]
    log_p: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that begins at each byte."""
    plain = np.concatenate([_PLAIN[data], np.full(2, 0x20, np.uint32)])
    joined = plain[:-2] << np.uint32(16) | plain[1:-1] << np.uint32(8) | plain[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - 15)


def _lowered(batch: pa.RecordBatch, column: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pc.utf8_lower(batch.column(column))], ["text"])


def learn_languages(labelled: DataFrame, doc_id: str = "doc_id", lang: str = "lang", text: str = "text") -> LanguageModel:
    """A model of every language in ``lang``, from a sample of the labelled documents.

    Of each language about :data:`DOCUMENTS_PER_LANGUAGE` documents are drawn by
    the hash of their id. Rows without a label or text are left out.
    """
    rows = labelled.select(F.xxhash64(doc_id).alias("draw"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna(subset=["lang", "text"])
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32))
    drawn = F.lit(False)
    for name, count in counts.items():
        drawn |= (F.col("lang") == name) & (F.pmod("draw", F.lit(count)) < DOCUMENTS_PER_LANGUAGE)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for start, data, offsets in text_slices(_lowered(batch, 1), 0):
                grams = _grams(data)
                for i, name in enumerate(names[start : start + len(offsets) - 1]):
                    seen = np.bincount(grams[offsets[i] : offsets[i + 1]], minlength=BUCKETS)
                    totals[name] = totals.get(name, 0) + seen
        for name, seen in totals.items():
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found), pa.array(seen[found])], ["lang", "gram", "n"])

    grams = rows.where(drawn).select("lang", "text").mapInArrow(count_grams, "lang string, gram long, n long")
    # At most one row per language and bucket.
    found = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts)
    table = np.full((len(languages), BUCKETS), 0.5)
    place = {name: i for i, name in enumerate(languages)}
    np.add.at(table, ([place[name] for name in found["lang"].to_pylist()], found["gram"].to_numpy()), found["n"].to_numpy())
    return LanguageModel(tuple(languages), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def fit_mixtures(likelihood: np.ndarray, first: np.ndarray, penalty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each document (rows), zero for those that don't pay for themselves, and the log likelihood they reach.

    ``likelihood`` has a row per run of words, scaled to a largest entry of 1;
    ``first`` is each document's first run. Every document has at least one run.
    """
    runs = np.diff(np.append(first, len(likelihood)))
    documents, languages = len(first), likelihood.shape[1]

    def fit(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(ROUNDS):
            mixed = likelihood * np.repeat(shares, runs, axis=0)
            total = np.maximum(mixed.sum(axis=1), 1e-30)
            shares = np.add.reduceat(mixed / total[:, None], first, axis=0) / runs[:, None]
        total = np.maximum((likelihood * np.repeat(shares, runs, axis=0)).sum(axis=1), 1e-30)
        return shares, np.add.reduceat(np.log(total), first)

    shares, fitted = fit(np.full((documents, languages), 1 / languages))
    rows = np.arange(documents)
    open_ = shares > 0
    for _ in range(languages - 1):
        weakest = np.where(open_, shares, np.inf).argmin(axis=1)
        fewer = shares.copy()
        fewer[rows, weakest] = 0
        fewer = fewer + 1e-6 * (open_ & (np.arange(languages) != weakest[:, None]))
        fewer, refitted = fit(fewer / np.maximum(fewer.sum(axis=1, keepdims=True), 1e-30))
        better = (refitted + penalty >= fitted) & (open_.sum(axis=1) > 1)
        shares[better], fitted[better] = fewer[better], refitted[better]
        open_[rows[better], weakest[better]] = False
    return shares, fitted


def identify_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, shares, fit``: the main language, its share, and all languages found with their shares.

    ``fit`` says how well these languages together explain the text: the mean log
    probability of its trigrams above that of trigrams drawn at random. One row per input row. The language is ``und``, with score 0, for a NULL
    text, one without letters, and when the model knows no language.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = np.array(model.languages, object)

    def shares_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares and fit per document, all zero for a document without words."""
        inside = _PLAIN[data] != 0x20
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = inside[offsets[:-1][offsets[:-1] < len(data)]]
        words = np.flatnonzero(begins)
        bounds = np.searchsorted(words, offsets)
        number = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        starts = words[number % RUN_WORDS == 0]
        first = np.searchsorted(starts, offsets)
        shares, fit = np.zeros((len(offsets) - 1, len(names))), np.zeros(len(offsets) - 1)
        full = np.diff(first) > 0
        if full.any():
            grams = _grams(data)
            logs = np.stack([np.add.reduceat(log_p[grams], starts) for log_p in model.log_p], axis=1)
            most, begins = logs.max(axis=1, keepdims=True), first[:-1][full]
            shares[full], fitted = fit_mixtures(np.exp(logs - most), begins, np.log(np.diff(first)[full] + 1) + 2)
            sizes = np.diff(np.append(starts[begins], len(data)))
            fit[full] = (fitted + np.add.reduceat(most[:, 0], begins)) / sizes + np.log(BUCKETS)
        return shares, fit

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.match_substring_regex(batch.column(1), r"\pL").to_numpy(zero_copy_only=False)
            for start, data, offsets in text_slices(_lowered(batch, 1), 0):
                stop = start + len(offsets) - 1
                shares, fit = shares_of(data, offsets) if len(names) else (np.zeros((stop - start, 1)), np.zeros(stop - start))
                known = lettered[start:stop] & (shares.sum(axis=1) > 0)
                best = shares.argmax(axis=1)
                predicted = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                score = np.where(known, shares.max(axis=1), 0.0).clip(0, 1)
                found = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 1e-3)] if k else [] for row, k in zip(shares, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(predicted, pa.string()), pa.array(score), pa.array(found, pa.map_(pa.string(), pa.float64())), pa.array(fit)],
                    ["doc_id", "lang_pred", "score", "shares", "fit"],
                )

    return rows.mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double, shares map<string,double>, fit double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
