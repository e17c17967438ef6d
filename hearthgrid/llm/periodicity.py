"""Passages that repeat with a period, such as a phrase said over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends. Runs come from a suffix automaton.
Its suffix links form a tree in which each prefix of the text is a path from
the root; a link-cut structure cuts the tree into segments by the last
position where a node's strings ended. Each further word recolours its path.
A segment met on the way tells how long the text up to here (``L`` words)
agrees with the text up to an earlier position ``d`` words back. With
``d <= L`` the last ``L + d`` words have period ``d``, and none smaller, as
the string would then have ended later. Where the next word breaks the
period, the run is whole.

Only words that some run may hold reach the automaton: a long run repeats
each of its windows of a few words within itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.words import Words, find_words, mixed, span_hashes, text_slices, window_hashes

_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def suffix_links(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``codes``: (link and longest length of each
    state, state of each prefix). State 1 is the root; 0 stands for none."""
    steps: list[dict[int, int]] = [{}, {}]
    link, longest, prefixes, last = [0, 0], [0, 0], [], 1
    for n, code in enumerate(codes, 1):
        state = len(steps)
        steps.append({})
        longest.append(n)
        link.append(1)
        while last and code not in steps[last]:
            steps[last][code] = state
            last = link[last]
        if last:
            after = steps[last][code]
            if longest[after] == longest[last] + 1:
                link[state] = after
            else:  # strings that also end here get a state of their own
                copy = len(steps)
                steps.append(steps[after].copy())
                longest.append(longest[last] + 1)
                link.append(link[after])
                link[after] = link[state] = copy
                while last and steps[last].get(code) == after:
                    steps[last][code] = copy
                    last = link[last]
        last = state
        prefixes.append(state)
    return link, longest, prefixes


def find_runs(codes: list[int], least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of at least ``least`` words
    and ``repeats`` periods (two or more), by start and period."""
    parent, longest, prefixes = suffix_links(codes)
    # Each segment is a splay tree, higher nodes to the left. Its root knows
    # where the segment's strings ended last; a root's parent is the node
    # above the segment.
    left, right, seen = [0] * len(parent), [0] * len(parent), [-1] * len(parent)

    def lift(node: int) -> None:
        """Makes ``node`` the root of its splay tree."""
        while (above := parent[node]) and (left[above] == node or right[above] == node):
            top = parent[above]
            inner = top and (left[top] == above or right[top] == above)
            if inner and (left[top] == above) == (left[above] == node):
                turn(above)
                turn(node)
            else:
                turn(node)
                if inner:
                    turn(node)

    def turn(node: int) -> None:
        above = parent[node]
        top = parent[above]
        if left[above] == node:
            moved = left[above] = right[node]
            right[node] = above
        else:
            moved = right[above] = left[node]
            left[node] = above
        if moved:
            parent[moved] = above
        if top:
            if left[top] == above:
                left[top] = node
            elif right[top] == above:
                right[top] = node
        parent[above], parent[node] = node, top
        seen[node] = seen[above]

    out, n = [], len(codes)
    for i, node in enumerate(prefixes):
        below = 0
        while node:
            lift(node)
            end, deeper = seen[node], right[node]
            if deeper:
                seen[deeper] = end
            right[node] = below
            if end >= 0:
                period, agree = i - end, longest[node]
                length = agree + period
                if period <= agree and length >= least and length >= repeats * period and (
                        i + 1 == n or codes[i + 1] != codes[i + 1 - period]):
                    out.append((i + 1 - length, length, period))
            below, node = node, parent[node]
        seen[below] = i
    return sorted(out, key=lambda run: (run[0], run[2]))


def doubtful(hashes: np.ndarray, rows: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Which words may lie in a run.

    A run of length ``l`` holds each of its windows of ``least - least //
    repeats`` words or fewer a second time, a period away. So words outside
    such windows are dropped, and what is left falls into stretches, within
    which the same holds again.
    """
    size = min(8, least - least // repeats)
    inside = np.ones(len(hashes), bool)
    windows = window_hashes(hashes, size)
    while len(windows):
        breaks = np.concatenate(([0], np.cumsum((rows[1:] != rows[:-1]) | ~inside[1:] | ~inside[:-1])))
        at = np.flatnonzero(breaks[size - 1:] == breaks[:len(windows)])
        keys = mixed(windows[at] ^ mixed(breaks[at].astype(np.uint64)))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
        edges = np.zeros(len(hashes) + 1, np.int64)
        edges[twice] += 1
        edges[twice + size] -= 1
        kept = np.cumsum(edges[:-1]) > 0
        if kept.sum() == inside.sum():
            return kept
        inside = kept
    return np.zeros(len(hashes), bool)


def stretches(inside: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring words of one row that are all inside."""
    at = np.flatnonzero(inside)
    if len(at):
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(rows[at]) > 0)) + 1
        yield from zip(at[np.append(0, cut)].tolist(), (at[np.append(cut, len(at)) - 1] + 1).tolist())


def runs_of_slice(data: np.ndarray, found: Words, least: int,
                  repeats: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each row that has any; starts count the row's words."""
    inside = doubtful(span_hashes(data, found.starts, found.stops), found.rows, least, repeats)
    raw, out = data.tobytes(), {}
    for a, b in stretches(inside, found.rows):
        codes: dict[bytes, int] = {}
        spans = zip(found.starts[a:b].tolist(), found.stops[a:b].tolist())
        row = int(found.rows[a])
        first = a - int(found.firsts[row])
        runs = find_runs([codes.setdefault(raw[i:j], len(codes)) for i, j in spans], least, repeats)
        if runs:
            out.setdefault(row, []).extend((start + first, *rest) for start, *rest in runs)
    return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words less those that a run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, least: int = 24, repeats: int = 3, text: str = "text",
                  id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``.

    ``runs`` lists ``start, length, period`` in words, by start and period,
    of every run of at least ``least`` words and ``repeats`` periods.
    ``collapsed`` is the text with one space between words and each run cut
    to its first period. Words are split at ASCII white space. Null, empty
    and blank texts have no runs and collapse to an empty text. Repeated
    ids and rows are judged each for itself; other columns are not read.
    """
    if repeats < 2 or least < 2:
        raise ValueError("a run has at least two words and two periods")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                held = runs_of_slice(part.data, find_words(part.data, part.bounds), least, repeats)
                raw, bounds = part.data.tobytes(), part.bounds.tolist()
                collapsed = []
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    words = raw[a:b].split()
                    collapsed.append(b" ".join(without_repeats(words, held[row]) if row in held else words))
                runs = [[dict(zip(("start", "length", "period"), run)) for run in held.get(row, ())]
                        for row in range(len(collapsed))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(collapsed)), pa.array(runs, _RUNS),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
            .mapInArrow(find, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, "
                              "collapsed string")
            .withColumnRenamed("id", id_column))


def repetition_report(docs: DataFrame, least: int = 24, repeats: int = 3, text: str = "text",
                      id_column: str = "doc_id") -> DataFrame:
    """How periodic each text is: id, ``n_runs``, ``start``, ``length``,
    ``period`` and ``exponent_milli`` of the run with most repetitions (its
    length over its period, ties to the smallest start, then period; null
    without runs), and SHA-256 digests of all runs, one
    ``start,length,period`` a line, and of the collapsed text."""
    found = periodic_runs(docs, least, repeats, text, id_column)

    def denser(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(more, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    top = F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), denser))
    return (found.withColumn("top", top)
            .select(id_column, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length",
                    "top.period", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
