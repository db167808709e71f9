"""Unoptimised NumPy reference implementations, written from the algorithm definitions, for verifying results."""

from typing import NamedTuple

import numpy as np
import pandas as pd


def complete_rows(df, numeric_cols, label=None):
    """Return rows with finite numeric values and a non-null label (if given), sorted by ID."""
    finite_df = df[np.isfinite(df[list(numeric_cols)]).all(axis=1)]
    return (finite_df.dropna(subset=label) if label else finite_df).sort_values(
        df.columns[0], ignore_index=True
    )


def standardise(x, fit_rows=slice(None)):
    x = np.asarray(x, float)
    return (x - x[fit_rows].mean(axis=0)) / np.where(
        np.ptp(x[fit_rows], axis=0) > 0, x[fit_rows].std(axis=0), 1
    )


def min_max_scale(x):
    x = np.asarray(x, float)
    return (x - x.min(axis=0)) / np.where(np.ptp(x, axis=0) > 0, np.ptp(x, axis=0), 1)


class LabelledDataset(NamedTuple):
    """Standardised features and their labels, sorted by ID."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    train: np.ndarray

    @classmethod
    def of(cls, df, features, label, is_train=lambda ids: ids % 5 != 0):
        rows = (
            complete_rows(df, features, label)
            if df[label].dtype == object
            else complete_rows(df, [*features, label])
        )
        ids = rows.row_id.to_numpy()
        train_mask = is_train(ids) if is_train else np.ones(len(ids), bool)
        return cls(
            ids,
            standardise(rows[list(features)], train_mask),
            rows[label].to_numpy(),
            train_mask,
        )

    def linear_error(self, rows=None):
        """Return the mean squared error of a least-squares fit on ``rows`` (default: the holdout set)."""
        rows = ~self.train if rows is None else rows
        return np.mean(
            (
                linear(ridge(self.x[self.train], self.y[self.train], 0), self.x[rows])
                - self.y[rows]
            )
            ** 2
        )

    def guessing_accuracy(self):
        return np.mean(self.y[~self.train] == pd.Series(self.y[self.train]).mode()[0])


def linear(coefficients, x):
    return coefficients[0] + x @ coefficients[1:]


def ridge(x, y, alpha):
    design = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(x.shape[1])))[0]
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def elastic_net(x, y, l1, l2=0.0):
    """Fit an elastic net using proximal gradient descent."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x) + l2 * np.eye(x.shape[1])
    xy_covariance = centred.T @ y / len(x)
    weights = np.zeros(x.shape[1])
    step = 1 / np.linalg.norm(gram, 2)
    for _ in range(20_000):
        updated = weights - step * (gram @ weights - xy_covariance)
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step * l1, 0)
    return np.append(y.mean() - x.mean(axis=0) @ weights, weights)


def polynomial_features(x, degree):
    powers = [p for p in np.ndindex(*[degree + 1] * x.shape[1]) if 0 < sum(p) <= degree]
    return np.column_stack([np.prod(x ** np.array(p), axis=1) for p in powers])


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def logistic_probabilities(x, y, x_test):
    """Predict probabilities for ``x_test``, minimising L2-penalised cross-entropy by accelerated gradient descent."""
    design = np.column_stack([np.ones(len(x)), x])
    one_hot = y[:, None] == np.unique(y)
    penalty = np.diag(np.arange(design.shape[1]) > 0)
    preconditioner = np.linalg.inv(design.T @ design / 2 + penalty)
    weights = lookahead = np.zeros((design.shape[1], one_hot.shape[1]))
    while (
        np.abs(
            gradient := design.T @ (softmax(design @ lookahead) - one_hot)
            + penalty @ lookahead
        ).max()
        > 1e-4
    ):
        updated = lookahead - preconditioner @ gradient
        weights, lookahead = updated, updated + 0.97 * (updated - weights)
    return softmax(linear(lookahead, x_test))


def gaussian_posteriors(x, y, x_test, kind):
    """Return class posteriors for ``x_test`` under LDA, QDA or Gaussian naive Bayes."""
    groups = [x[y == label] for label in np.unique(y)]
    scatters = [(g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) for g in groups]
    scores = []
    for group, scatter in zip(groups, scatters):
        covariance = (
            1e-9 * np.eye(x.shape[1])
            + {
                "lda": sum(scatters) / max(len(x) - len(groups), 1),
                "qda": scatter / max(len(group) - 1, 1),
                "naive_bayes": np.diag(group.var(axis=0)),
            }[kind]
        )
        offsets = x_test - group.mean(axis=0)
        distance = (offsets * np.linalg.solve(covariance, offsets.T).T).sum(axis=1)
        scores.append(
            np.log(len(group)) - (distance + np.linalg.slogdet(covariance)[1]) / 2
        )
    return softmax(np.column_stack(scores))


def gradient_boosting(bins, y, rounds, classify, depth=3, learning_rate=0.1):
    """Fit gradient-boosted trees sequentially and return the fitted values or class probabilities."""

    def fit_tree(node_mask, residuals, hessians, remaining_depth):
        def gain(mask):
            return (mask @ residuals) ** 2 / (mask @ hessians + 1)

        if not remaining_depth:
            return node_mask * (node_mask @ residuals) / (node_mask @ hessians + 1)
        right = splits[(gain(node_mask & splits) + gain(node_mask & ~splits)).argmax()]
        return sum(
            fit_tree(node_mask & side, residuals, hessians, remaining_depth - 1)
            for side in (right, ~right)
        )

    splits = np.concatenate([column > np.arange(256)[:, None] for column in bins.T])
    targets = np.eye(y.max() + 1)[y] if classify else y[:, None]
    scores = np.tile(np.log(targets.sum(axis=0)) if classify else y.mean(), (len(y), 1))
    for _ in range(rounds):
        fitted = softmax(scores) if classify else scores
        hessians = fitted * (1 - fitted) if classify else np.ones_like(fitted)
        trees = [
            fit_tree(np.ones(len(y), bool), *pair, depth)
            for pair in zip((targets - fitted).T, hessians.T)
        ]
        scores = scores + learning_rate * (
            1 - classify / targets.shape[1]
        ) * np.column_stack(trees)
    return softmax(scores) if classify else scores


def folds(labels, num_folds=5):
    """Assign stratified folds by splitting each label's rows into contiguous chunks."""
    fold_ids = np.zeros(len(labels), int)
    for label in np.unique(labels):
        for fold_id, rows in enumerate(
            np.array_split(np.flatnonzero(labels == label), num_folds)
        ):
            fold_ids[rows] = fold_id
    return fold_ids


def pairwise_distances(a, b):
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1])))


def reduce_distances_chunked(a, b, reduce_fn):
    """Apply ``reduce_fn`` to the pairwise distance matrix in chunks of rows."""
    return [
        result
        for start in range(0, len(a), 32)
        for result in reduce_fn(pairwise_distances(a[start : start + 32], b))
    ]


def neighbours(a, b, k):
    """Return the indices of the ``k`` nearest rows of ``b`` for each row of ``a``, breaking ties by lowest index."""

    def find_nearest(row):
        candidates = np.flatnonzero(
            row <= np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
        )
        return candidates[row[candidates].argsort(kind="stable")[:k]]

    return np.array(reduce_distances_chunked(a, b, lambda d: map(find_nearest, d)))


def neighbour_probabilities(sq_distances, perplexity):
    """Return each row's neighbour probabilities, bisecting on the kernel precision to match ``perplexity``."""
    shifted = sq_distances - sq_distances.min(axis=1, keepdims=True)
    log_precision = np.zeros((len(sq_distances), 1))
    for step in 20 / 2.0 ** np.arange(50):
        probabilities = softmax(-np.exp(log_precision) * shifted)
        entropy = -(probabilities * np.log(probabilities + 1e-300)).sum(
            axis=1, keepdims=True
        )
        log_precision += np.where(entropy > np.log(perplexity), step, -step)
    return probabilities


def dbscan(x, radius, min_samples):
    """Return DBSCAN cluster labels and the core point mask."""
    neighbourhoods = reduce_distances_chunked(
        x, x, lambda d: map(np.flatnonzero, d <= radius)
    )
    is_core = np.array([len(rows) >= min_samples for rows in neighbourhoods])
    labels = np.full(len(x), -1)
    for seed in np.flatnonzero(is_core):
        cluster_id = labels.max() + 1
        frontier = [seed] if labels[seed] < 0 else []
        while frontier:
            reachable = neighbourhoods[frontier.pop()]
            unassigned = reachable[labels[reachable] < 0]
            labels[unassigned] = cluster_id
            frontier += list(unassigned[is_core[unassigned]])
    return labels, is_core


def silhouettes(x, labels):
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    is_member = cluster_ids[:, None] == np.arange(len(sizes))
    sums = np.array(
        reduce_distances_chunked(x, x, lambda d: d @ is_member.astype(float))
    )
    intra = sums[is_member] / np.maximum(sizes[cluster_ids] - 1, 1)
    inter = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_ids] > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0,
    )


def within_cluster_sum_of_squares(x, labels):
    return sum(
        x[labels == label].var(axis=0).sum() * np.sum(labels == label)
        for label in np.unique(labels)
    )


def cluster_indices(x, labels):
    """Return the Davies-Bouldin and Calinski-Harabasz indices."""
    groups = [x[labels == label] for label in np.unique(labels)]
    centroids = np.array([group.mean(axis=0) for group in groups])
    scatter = np.array(
        [
            np.linalg.norm(group - centroid, axis=1).mean()
            for group, centroid in zip(groups, centroids)
        ]
    )
    separation = pairwise_distances(centroids, centroids)
    wcss = within_cluster_sum_of_squares(x, labels)
    davies_bouldin = (
        ((scatter + scatter[:, None]) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )
    return davies_bouldin, (x.var(axis=0).sum() * len(x) - wcss) / wcss * (
        len(x) - len(groups)
    ) / (len(groups) - 1)


def kmeans(x, k, n_init=10):
    """Return the cluster labels from the best of ``n_init`` k-means++ runs."""
    rng, runs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids, labels = x[rng.integers(len(x), size=1)], None
        while len(centroids) < k:
            costs = pairwise_distances(x, centroids).min(axis=1) ** 2
            centroids = np.vstack([centroids, rng.choice(x, p=costs / costs.sum())])
        while not np.array_equal(
            labels, labels := pairwise_distances(x, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [x[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        runs.append(labels)
    return min(runs, key=lambda labels: within_cluster_sum_of_squares(x, labels))


def ward_sum_of_squares(x, k):
    """Return the within-cluster sum of squares for exact Ward linkage, using the nearest-neighbour chain algorithm."""
    centroids = x.T.copy()
    sizes = np.ones(len(x))
    chain = []
    merge_costs = []
    while len(merge_costs) < len(x) - 1:
        chain = chain or [int(sizes.argmax())]
        last = chain[-1]
        costs = (
            sizes
            * sizes[last]
            / (sizes + sizes[last])
            * np.square(centroids - centroids[:, [last]]).sum(axis=0)
        )
        costs[sizes == 0] = costs[last] = np.inf
        if len(chain) > 1 and costs[prev := chain[-2]] <= costs.min():
            centroids[:, prev] = np.average(
                centroids[:, [prev, last]], axis=1, weights=sizes[[prev, last]]
            )
            sizes[prev], sizes[last], chain = sizes[prev] + sizes[last], 0, chain[:-2]
            merge_costs.append(costs[prev])
        else:
            chain.append(int(costs.argmin()))
    return np.sort(merge_costs)[: len(x) - k].sum()


def mean_shift(x, bandwidth, min_fraction):
    """Return the mean shift modes in order of first appearance."""
    points, active = x.copy(), np.ones(len(x), bool)
    while active.any():
        shifted = np.array(
            reduce_distances_chunked(
                points[active], x, lambda d: softmax(-(d**2) / (2 * bandwidth**2)) @ x
            )
        )
        step, points[active] = np.linalg.norm(shifted - points[active], axis=1), shifted
        active[active] = step >= 1e-3
    modes, unassigned = [], np.ones(len(x), bool)
    while unassigned.any():
        is_member = (
            np.linalg.norm(points - points[unassigned.argmax()], axis=1) < bandwidth
        )
        modes += (
            [points[is_member].mean(axis=0)] if is_member.mean() >= min_fraction else []
        )
        unassigned &= ~is_member
    return np.array(modes)


def network_layers(model):
    """Return (activation, weights, biases) for each layer of a saved network."""
    return [
        (layer["activation"], np.stack(layer["weights"]), layer["biases"])
        for layer in model.layers
    ]


def network_inputs(model, rows):
    return (
        rows[list(model.input_columns)].to_numpy() - model.input_offsets
    ) / model.input_divisors


def forward(layers, x):
    """Run a forward pass and return each layer's output."""
    activations = {
        "relu": lambda z: z.clip(0),
        "leaky_relu": lambda z: np.where(z > 0, z, z / 100),
        "tanh": np.tanh,
        "sigmoid": lambda z: 1 / (1 + np.exp(-z)),
        "softmax": softmax,
        "linear": lambda z: z,
    }
    return [
        x := activations[name](x @ weights + biases) for name, weights, biases in layers
    ]
