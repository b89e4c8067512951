"""Triangles found in one shuffle, by sending each link to every place that may need it.

Users are dealt over groups by a hash of their id.  A cell is a set of up to
three groups; a link goes to every cell that holds the groups of both its ends,
one for each group that the third user can be in.  So each cell has
all links among its users, and each triangle is counted in exactly one cell,
with no table copied whole to every task.

The number of groups follows from the links: it grows until the fullest cell
holds no more than a fixed number of them, also where one user has a large
share of all links.  The links are copied as often as there are groups, so this
suits graphs of up to some billions of links; the ordered method of
:mod:`quiver.operators.triangles` copies none.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.session import staged

# Worker-side functions travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most links that one cell, and so one task, holds at a time.
CELL_LINKS = 1_000_000
#: Paths over two links that a task looks at in one go.
STEP_PATHS = 4_000_000


def _blocks(links: DataFrame, groups: int) -> DataFrame:
    """``links`` with the groups of their ends, ``p`` and ``q``."""
    group = lambda end: F.pmod(F.xxhash64(end), F.lit(groups)).cast("int")
    return links.withColumns({"p": group("lo"), "q": group("hi")})


def fullest_cell(links: DataFrame, groups: int) -> int:
    """No cell holds more links than this: three times the most between any two groups, either way round."""
    pair = [F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")]
    return 3 * (_blocks(links, groups).groupBy(*pair).count().agg(F.max("count")).first()[0] or 0)


def groups_needed(links: DataFrame, cell_links: int = CELL_LINKS) -> int:
    """Groups with which every cell holds at most ``cell_links`` links."""
    groups = max(2, ceil(sqrt(6 * links.count() / cell_links)))
    while (fullest := fullest_cell(links, groups)) > cell_links:
        groups = max(groups + 1, ceil(groups * min(fullest / cell_links, 4)))
    return groups


class Cell:
    """The links of one cell, each from the end with fewer links to that with more, in order of both ends."""

    def __init__(self, rows: pd.DataFrame):
        lo, hi = rows["lo"].to_numpy(), rows["hi"].to_numpy()
        users, ends = np.unique(np.concatenate([lo, hi]), return_inverse=True)
        place = np.empty(len(users), np.int64)
        place[np.argsort(np.bincount(ends), kind="stable")] = np.arange(len(users))
        lo, hi = np.split(place[ends], 2)
        order = np.lexsort((np.maximum(lo, hi), np.minimum(lo, hi)))
        up = (lo < hi)[order]
        fwd, rev = rows["fwd"].to_numpy()[order], rows["rev"].to_numpy()[order]
        self.u, self.v = np.minimum(lo, hi)[order], np.maximum(lo, hi)[order]
        self.out, self.back = np.where(up, fwd, rev), np.where(up, rev, fwd)
        #: Where each user's links begin; the last entry is the end.
        self.begins = np.searchsorted(self.u, np.arange(len(users) + 1))
        group = np.empty(len(users), np.int64)
        group[lo], group[hi] = rows["p"], rows["q"]
        self.group, self.groups = group, np.unique(group)

    def walks(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> int:
        """Closed walks around the triangles of the links ``u-v``, ``u-w`` and ``v-w``, each from one start.

        A triangle whose users do not span the cell's groups is counted in another cell.
        """
        corners = self.group[np.stack([self.u[first], self.v[first], self.v[second]])]
        here = (corners.min(0) == self.groups[0]) & (corners.max(0) == self.groups[-1])
        a, b, c = first[here], second[here], third[here]
        return int((self.out[a] * self.out[c] * self.back[b] + self.out[b] * self.back[c] * self.back[a]).sum())


def _runs(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``begins[i], begins[i] + 1, ...`` for ``lengths[i]`` steps each, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)


def _steps(loads: np.ndarray) -> Iterator[slice]:
    """Slices of ``loads`` that add up to about ``STEP_PATHS`` each."""
    ends = np.flatnonzero(np.diff(np.cumsum(loads) // STEP_PATHS)) + 1
    yield from map(slice, [0, *ends], [*ends, len(loads)])


def join_tables(cell: Cell) -> int:
    """Join the links of each user with each other, and the pairs with the link that closes them."""
    table = cell.u * len(cell.group) + cell.v
    later = cell.begins[cell.u + 1] - np.arange(len(cell.u)) - 1
    found = 0
    for step in _steps(later):
        first = np.repeat(np.arange(len(cell.u))[step], later[step])
        second = _runs(np.arange(len(cell.u))[step] + 1, later[step])
        closing = cell.v[first] * len(cell.group) + cell.v[second]
        third = np.minimum(np.searchsorted(table, closing), len(table) - 1)
        closed = table[third] == closing
        found += cell.walks(first[closed], second[closed], third[closed])
    return found


def probe_lists(cell: Cell) -> int:
    """Mark each user's neighbours, and look for marks in the neighbours' own lists."""
    marks = np.full(len(cell.group), -1)
    found = 0
    for user in np.flatnonzero(np.diff(cell.begins) > 1):
        links = np.arange(cell.begins[user], cell.begins[user + 1])
        neighbours = cell.v[links]
        marks[neighbours] = links
        lengths = cell.begins[neighbours + 1] - cell.begins[neighbours]
        third = _runs(cell.begins[neighbours], lengths)
        second = marks[cell.v[third]]
        closed = second >= 0
        found += cell.walks(np.repeat(links, lengths)[closed], second[closed], third[closed])
        marks[neighbours] = -1
    return found


def closed_walks_by_cell(links: DataFrame, method: Callable[[Cell], int] = join_tables,
                         cell_links: int = CELL_LINKS) -> DataFrame:
    """``walks``, one row a cell: closed three-step walks through three different users.

    ``links`` holds ``lo, hi, fwd, rev``: each pair of linked users once, with
    the number of edges from ``lo`` to ``hi`` and back.
    """
    links = staged(links, "links")
    groups = groups_needed(links, cell_links)
    copies = _blocks(links, groups).select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("third"))
    low, high = F.least("p", "q", "third").cast("long"), F.greatest("p", "q", "third")
    middle = F.col("p") + F.col("q") + F.col("third") - low - high
    copies = copies.withColumn("cell", (low * groups + middle) * groups + high).drop("third")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        cell, number = Cell(rows), int(rows["cell"].iloc[0])
        whole = {number // groups ** 2, number // groups % groups, number % groups} == set(cell.groups.tolist())
        return pd.DataFrame({"walks": [3 * method(cell) if whole else 0]})

    return copies.groupBy("cell").applyInPandas(count, "walks long")
