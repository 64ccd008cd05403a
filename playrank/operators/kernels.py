"""Numpy kernels run inside Spark tasks.

These functions are shipped to executors by value together with the tasks
that call them, so executors need numpy and pandas but not this package.
They use nothing but numpy and pandas.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Columns that are scored at once for a block of rows, and columns that give the first bound on a row's best.
TILE, FIRST_TILE = 16_384, 2_048


def best_columns(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``n`` best columns, ascending, and their scores; of equal scores the first columns are taken."""
    k = min(n, scores.shape[1])
    kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    above, ties = scores > kth, scores == kth
    chosen = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    chosen = np.nonzero(chosen)[1].reshape(len(scores), k)
    return chosen, np.take_along_axis(scores, chosen, axis=1)


def _in_order(columns: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((columns, -scores), axis=1)[:, :n]
    return np.take_along_axis(columns, order, axis=1), np.take_along_axis(scores, order, axis=1)


def best_products(vecs: np.ndarray, mat: np.ndarray, n: int, exclude=None, finish=lambda s: s.astype(np.float32),
                  tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vecs``, the ``n`` rows of ``mat`` with the greatest dot product, as (row numbers, scores).

    ``finish`` rounds the scores before they are compared, to single precision or to six decimals. ``exclude`` holds for each
    row the numbers that may not be chosen; where too few others are left, scores are -inf. Only ``tile`` products per row are held at once.

    Products are first taken in single precision. Only those that can still be among the best, whatever
    the rounding did to them, are computed exactly and compared.
    """
    rows = len(vecs)
    rough, lengths = vecs.astype(np.float32), np.linalg.norm(vecs, axis=1)
    best, picked = np.zeros((rows, 0), np.int64), finish(np.zeros((rows, 0)))
    start = 0
    while start < len(mat):
        part = mat[start:start + min(tile, max(start, FIRST_TILE, 2 * n))]
        scores = rough @ part.astype(np.float32).T
        gone = [] if exclude is None else [e[(e >= start) & (e < start + len(part))] - start for e in exclude]
        for r, columns in enumerate(gone):
            scores[r, columns] = -np.inf
        # More than the rounding of a product and of a finished score can come to.
        error = 1e-6 + (vecs.shape[1] + 8) * 2.0 ** -22 * lengths * np.linalg.norm(part, axis=1).max()
        if best.shape[1] == n:
            limit = picked.min(axis=1) - error
        elif len(part) > n:
            limit = np.partition(scores, len(part) - n, axis=1)[:, len(part) - n] - 2 * error
        else:
            limit = np.full(rows, -np.inf)
        # Written so that products beyond single precision are computed exactly too.
        wanted = ~(scores < np.nextafter(limit.astype(np.float32), np.float32(-np.inf))[:, None])
        for r, columns in enumerate(gone):
            wanted[r, columns] = False
        r, c = np.divmod(np.flatnonzero(wanted), len(part))
        counts = np.bincount(r, minlength=rows)
        place = best.shape[1] + np.arange(len(r)) - np.repeat(np.cumsum(counts) - counts, counts)
        width = max(best.shape[1] + counts.max(initial=0), min(n, start + len(part)))
        columns, exact = np.zeros((rows, width), np.int64), np.full((rows, width), -np.inf, picked.dtype)
        columns[:, :best.shape[1]], exact[:, :best.shape[1]] = best, picked
        columns[r, place], exact[r, place] = c + start, finish(np.einsum("nd,nd->n", vecs[r], part[c]))
        exact[np.isnan(exact)] = -np.inf
        chosen, picked = best_columns(exact, n)
        best = np.take_along_axis(columns, chosen, axis=1)
        start += len(part)
    return _in_order(best, picked, n)


def ranked(ids: np.ndarray, columns: np.ndarray, scores: np.ndarray, app_ids: np.ndarray) -> pd.DataFrame:
    """Chosen columns as rows, without those of score -inf."""
    out = pd.DataFrame({
        "player_idx": np.repeat(ids, columns.shape[1]).astype(np.int32),
        "rank": np.tile(np.arange(1, columns.shape[1] + 1, dtype=np.int32), len(columns)),
        "app_id": app_ids[columns.ravel()].astype(np.int32),
        "score": scores.ravel(),
    })
    return out[out["score"] > -np.inf]


def top_n_block(ids: np.ndarray, vecs: np.ndarray, app_ids: np.ndarray, app_mat: np.ndarray, n: int, exclude=None):
    """Exact top-n of one block of players: order by float score descending, then app id ascending.

    ``app_ids`` is sorted ascending, so a column index orders like its app id. ``exclude`` holds app ids per player.
    """
    if len(ids) == 0 or len(app_ids) == 0 or n == 0:
        return None
    if exclude is not None:
        exclude = [np.flatnonzero(np.isin(app_ids, e)) for e in exclude]
    return ranked(ids, *best_products(vecs, app_mat, n, exclude), app_ids)


def approx_top_n_block(ids: np.ndarray, vecs: np.ndarray, app_ids: np.ndarray, app_mat: np.ndarray, n: int, groups: int):
    """Approximate top-n of one block: the best n among the winners of ``groups`` groups of apps, with exact scores.

    Products are taken in single precision. An app is missed when a better one is in its group. Apps are dealt
    to groups by turns, so groups hardly depend on what apps are about.
    """
    rows, m = len(ids), len(app_ids)
    if m <= max(groups, n):
        return top_n_block(ids, vecs, app_ids, app_mat, n)
    rough = vecs.astype(np.float32)
    winner = np.zeros((rows, groups), np.int64)
    best = np.full((rows, groups), -np.inf, np.float32)
    tile = groups * max(1, TILE // groups)
    for start in range(0, m, tile):
        part = app_mat[start:start + tile]
        scores = np.full((rows, -(-len(part) // groups) * groups), -np.inf, np.float32)
        np.matmul(rough, part.T, out=scores[:, :len(part)])
        scores = scores.reshape(rows, -1, groups)
        turn = scores.argmax(axis=1)
        top = np.take_along_axis(scores, turn[:, None], axis=1)[:, 0]
        better = top > best
        best[better] = top[better]
        winner[better] = (start + turn * groups + np.arange(groups))[better]
    chosen = np.take_along_axis(winner, np.argpartition(-best, n - 1, axis=1)[:, :n], axis=1)
    exact = np.einsum("rd,rnd->rn", vecs, app_mat[chosen].astype(np.float64)).astype(np.float32)
    return ranked(ids, *_in_order(chosen, exact, n), app_ids)


def partial_gram(batches):
    """Y'Y of the vectors one task sees, as one row of rank^2 values."""
    acc = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        y = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        g = y.T @ y
        acc = g if acc is None else acc + g
    if acc is not None:
        yield pd.DataFrame({"gram": [acc.ravel().tolist()]})


def solve_players(pdf: pd.DataFrame, yty: np.ndarray, alpha: float, reg_param: float) -> pd.DataFrame:
    """Implicit-ALS normal equations of every player in ``pdf`` (rows sorted by player_idx).

    For each player: (Y'Y + sum alpha*|z|*y*y' + reg_param*p*I) x = sum_{z>0} (1 + alpha*|z|)*y,
    with p the number of ratings above 0; p = 0 gives the zero vector.
    """
    ids = pdf["player_idx"].to_numpy()
    z = pdf["rating"].to_numpy(dtype=np.float64)
    y = np.stack(pdf["features"].to_numpy()).astype(np.float64)
    rank = y.shape[1]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1])
    c = alpha * np.abs(z)
    positive = (z > 0).astype(np.float64)
    a = np.add.reduceat((y * c[:, None])[:, :, None] * y[:, None, :], starts, axis=0)
    b = np.add.reduceat(((1.0 + c) * positive)[:, None] * y, starts, axis=0)
    p = np.add.reduceat(positive, starts)
    a += yty[None, :, :] + (reg_param * p)[:, None, None] * np.eye(rank)[None, :, :]
    x = np.zeros((len(starts), rank))
    solvable = p > 0
    if solvable.any():
        x[solvable] = np.linalg.solve(a[solvable], b[solvable][:, :, None])[:, :, 0]
    return pd.DataFrame({"player_idx": ids[starts].astype(np.int32), "features": list(x)})


def solve_sorted_batches(batches, yty: np.ndarray, alpha: float, reg_param: float, max_rows: int = 4096):
    """Solve players from batches sorted by player_idx; a player split across batches is carried over."""
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if len(pdf) == 0:
            continue
        ids = pdf["player_idx"].to_numpy()
        last_start = int(np.searchsorted(ids, ids[-1], side="left"))
        carry = pdf.iloc[last_start:]
        done = pdf.iloc[:last_start]
        for s in range(0, len(done), max_rows):
            part = done.iloc[s:s + max_rows]
            # Cut only at player boundaries.
            end = s + len(part)
            if end < len(done):
                pid = done["player_idx"].iat[end - 1]
                while end < len(done) and done["player_idx"].iat[end] == pid:
                    end += 1
                part = done.iloc[s:end]
            yield solve_players(part, yty, alpha, reg_param)
    if carry is not None and len(carry):
        yield solve_players(carry, yty, alpha, reg_param)


def sum_equations(pdf: pd.DataFrame, alpha: float) -> pd.DataFrame:
    """One part of a game's normal equations: its ratings' share of the matrix and the right side, and how many are above 0."""
    z = pdf["rating"].to_numpy(dtype=np.float64)
    x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
    c = alpha * np.abs(z)
    return pd.DataFrame({"app_id": pdf["app_id"].iloc[:1].to_numpy(), "matrix": [((x * c[:, None]).T @ x).ravel()],
                         "target": [((1 + c) * (z > 0)) @ x], "liked": [int((z > 0).sum())]})


def solve_equations(pdf: pd.DataFrame, gram: np.ndarray, reg_param: float) -> pd.DataFrame:
    """The game's vector from all parts of its equations."""
    matrix = gram + np.sum(np.stack(pdf["matrix"].to_numpy()), axis=0).reshape(gram.shape)
    matrix += reg_param * pdf["liked"].sum() * np.eye(len(gram))
    y = np.linalg.solve(matrix, np.sum(np.stack(pdf["target"].to_numpy()), axis=0))
    return pd.DataFrame({"app_id": pdf["app_id"].iloc[:1].to_numpy(), "features": [y]})


def best_rows(batches, app_ids: np.ndarray, app_mat: np.ndarray, n: int, block: int = 1024):
    """For each game, the ``n`` players of this task with the greatest products, without those who own it."""
    if not len(app_ids):
        return
    ids, best = np.zeros((len(app_ids), 0), np.int64), np.zeros((len(app_ids), 0))
    for pdf in batches:
        for start in range(0, len(pdf), block):
            part = pdf.iloc[start:start + block]
            scores = np.round(app_mat @ np.stack(part["features"].to_numpy()).astype(np.float64).T, 9)
            sizes = part["exclude"].map(len).to_numpy()
            if sizes.any():
                games = np.searchsorted(app_ids, np.concatenate(part["exclude"].to_numpy()))
                scores[games.astype(np.int64), np.repeat(np.arange(len(part)), sizes)] = -np.inf
            best = np.hstack([best, scores])
            ids = np.hstack([ids, np.broadcast_to(part["player_id"].to_numpy(), scores.shape)])
            order = np.lexsort((ids, -best), axis=1)[:, :n]
            ids, best = np.take_along_axis(ids, order, axis=1), np.take_along_axis(best, order, axis=1)
    for g in range(0, len(app_ids), 1000):
        part = slice(g, g + 1000)
        out = pd.DataFrame({"app_id": np.repeat(app_ids[part], best.shape[1]).astype(np.int32), "player_id": ids[part].ravel(), "score": best[part].ravel()})
        yield out[out["score"] > -np.inf]
