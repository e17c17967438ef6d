"""Counts of words, lines and characters of whole texts, vectorised."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.words import (byte_table, find_words, mixed, span_hashes, text_slices,
                                  window_hashes)

#: Counts of each text: words; code points in words; characters of
#: ``#*$%&|<>``; lines with a word; of these, lines equal to an earlier one;
#: words in 5-word windows found twice or more; words equal to the one
#: before; bytes of upper- and lower-case A-Z and of digits; exclamation
#: marks; words without letter, digit or non-ASCII character; different
#: words.
STATS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
         "n_same_next", "n_upper", "n_lower", "n_digits", "n_exclaims", "n_bare", "n_distinct")


def _met_before(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to an earlier one, equal to any other) within each row."""
    keys = mixed(hashes ^ mixed(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return later, later | any_


def text_stats(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """``STATS`` of neighbouring texts."""
    rows_n = len(bounds) - 1

    def per_row(flags: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(flags)
        return np.diff(np.searchsorted(at, bounds))

    def count(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=rows_n)

    words = find_words(data, bounds)
    hashes = span_hashes(data, words.starts, words.stops)
    letters = b"abcdefghijklmnopqrstuvwxyz"
    out = {"n_words": np.diff(words.firsts),
           "word_chars": per_row(~byte_table(bytes([*range(9, 14), 32, *range(128, 192)]))[data]),
           "n_symbols": per_row(byte_table(b"#*$%&|<>")[data]),
           "n_upper": per_row(byte_table(letters.upper())[data]),
           "n_lower": per_row(byte_table(letters)[data]),
           "n_digits": per_row(byte_table(b"0123456789")[data]),
           "n_exclaims": per_row(data == 33)}

    # Lines that hold a word.
    cuts = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1], cuts + 1)
    starts = starts[starts < len(data)]
    line_rows = np.searchsorted(bounds, starts, "right") - 1
    stops = np.minimum(np.append(cuts, len(data))[np.searchsorted(cuts, starts)],
                       bounds[line_rows + 1])
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops, line_rows = starts[filled], stops[filled], line_rows[filled]
    later, _ = _met_before(span_hashes(data, starts, stops), line_rows)
    out |= {"n_lines": count(line_rows), "n_dup_lines": count(line_rows[later])}

    runs = window_hashes(hashes, 5)
    inside = np.flatnonzero(words.rows[:len(runs)] == words.rows[4:]) if len(runs) else \
        np.zeros(0, np.int64)
    _, twice = _met_before(runs[inside], words.rows[inside])
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, inside[twice], 1)
    np.add.at(steps, inside[twice] + 5, -1)
    out["n_repeat_words"] = count(words.rows[np.cumsum(steps)[:-1] > 0])

    same = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    out["n_same_next"] = count(words.rows[1:][same])
    later, _ = _met_before(hashes, words.rows)
    out["n_distinct"] = count(words.rows[~later])
    solid = np.concatenate(([0], np.cumsum(
        byte_table(bytes([*letters, *letters.upper(), *b"0123456789", *range(128, 256)]))[data])))
    out["n_bare"] = count(words.rows[solid[words.stops] == solid[words.starts]])
    return out


def with_stats(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with the ``STATS`` of its text. Null
    and empty texts have zeros."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("_text")):
                stats = text_stats(part.data, part.bounds)
                rows = len(part.bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(part.first, rows) for c in keep),
                     *(pa.array(stats[s].astype(np.int64)) for s in STATS)], [*keep, *STATS])

    kinds = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep),
                       *(f"{s} long" for s in STATS)])
    return docs.select(*(F.col(f"`{c}`") for c in keep), F.col(text).alias("_text")) \
        .mapInArrow(count, kinds)
