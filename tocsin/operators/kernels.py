"""The NumPy steps that tasks run on bounded pieces of data.

This module imports nothing from the package and is sent along with the tasks, so executors need
NumPy and pandas but not the package itself.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100
_UNREACHED = 1 << 62


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's links in pieces that are large, but small enough for a task's memory."""
    while parts := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield pd.concat(parts)


def _factorize_edges(piece: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A piece's distinct nodes, and the two ends of each link as positions among them."""
    ends, nodes = pd.factorize(piece[["node", "neighbour"]].to_numpy().ravel())
    return nodes, ends[0::2], ends[1::2]


def local_roots(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Each node of each piece with the ``root`` of all that the piece connects it to.

    The root is the node that draws the lowest lot, and a node draws the same lot in every piece.
    ``is_home`` says that the node's own links lie in this piece.
    """
    for piece in _pieces(batches):
        nodes, sources, targets = _factorize_edges(piece)
        by_lot = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        sources, targets = np.argsort(by_lot)[np.stack([sources, targets])]
        nodes, root = nodes[by_lot], np.arange(len(nodes))
        while (root[sources] != root[targets]).any():
            lower, higher = np.sort([root[sources], root[targets]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root[root] != root).any():
                root = root[root]
        is_home = np.bincount(sources, minlength=len(nodes)) > 0
        yield pd.DataFrame({"node": nodes, "root": nodes[root], "is_home": is_home})


def local_routes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best ``hops`` and ``origin`` that each piece offers its nodes.

    A link carries the route known so far to its first node, with null hops if there is none.
    """
    for piece in _pieces(batches):
        known = piece["hops"].notna().to_numpy()
        if not known.any():
            continue
        nodes, sources, targets = _factorize_edges(piece)
        # One number orders routes by their hops and then by their origin.
        ranks, origins = pd.factorize(piece["origin"].to_numpy()[known], sort=True)
        hop = len(origins)
        given = np.full(len(nodes), _UNREACHED)
        given[sources[known]] = (
            piece["hops"].to_numpy()[known].astype(np.int64) * hop + ranks
        )
        costs = given.copy()
        while (cheaper := costs[sources] + hop < costs[targets]).any():
            np.minimum.at(costs, targets[cheaper], costs[sources[cheaper]] + hop)
        hops, ranks = np.divmod(costs[costs < given], hop)
        yield pd.DataFrame(
            {"node": nodes[costs < given], "hops": hops, "origin": origins[ranks]}
        )


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column indexes of the ``k`` highest scores in each row, in no particular order."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(scores)), k), columns.ravel()


def weighted_geometric_medians(
    points: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    start: np.ndarray,
    slack: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Geometric medians of many point sets at once, and lower bounds on their mean distances.

    Points are complex numbers; the sets lie one after another and have the given ``sizes``. This
    is Weiszfeld's iteration with the nearest point's term kept exact, which lets it land on a
    point and leave one. A set stops once the slope at its centre is below ``slack``, or else
    after a fixed effort; the lower bound holds either way.
    """
    centres = start.copy()
    bounds = np.zeros(len(sizes))
    open_sets = np.arange(len(sizes))
    for _ in range(2000):
        firsts = np.cumsum(sizes) - sizes
        share = weights / np.repeat(np.add.reduceat(weights, firsts), sizes)
        offset = points - np.repeat(centres[open_sets], sizes)
        distance = np.abs(offset)
        least = np.minimum.reduceat(distance, firsts)
        closest = np.flatnonzero(distance == np.repeat(least, sizes))
        nearest = points[closest[np.searchsorted(closest, firsts)]]
        at_nearest = points == np.repeat(nearest, sizes)

        hold = np.add.reduceat(share * at_nearest, firsts)
        grip = np.where(at_nearest, 0, share / np.maximum(distance, 1e-150))
        stiffness = np.add.reduceat(grip, firsts)
        pull = np.add.reduceat(grip * offset, firsts)
        to_nearest = nearest - centres[open_sets]
        slope = np.where(
            to_nearest == 0,
            np.maximum(np.abs(pull) - hold, 0),
            np.abs(pull + hold * np.exp(1j * np.angle(to_nearest))),
        )
        # By convexity, and as the optimum is no farther away than the two mean distances together.
        bounds[open_sets] = (
            np.add.reduceat(share * distance, firsts) * (1 - slope) / (1 + slope)
        )

        moving = slope > slack
        if not moving.any():
            break
        tug = (pull - stiffness * to_nearest)[moving]
        stretch = np.maximum(np.abs(tug) - hold[moving], 0) / np.maximum(
            stiffness[moving], 1e-150
        )
        centres[open_sets[moving]] = nearest[moving] + stretch * np.exp(
            1j * np.angle(tug)
        )
        kept = np.repeat(moving, sizes)
        points, weights = points[kept], weights[kept]
        sizes = sizes[moving]
        open_sets = open_sets[moving]
    return centres, bounds
