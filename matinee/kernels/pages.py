"""An index that clusters item factors into small pages, so that each query needs to score only a few pages."""

import math

import numpy as np

ITEMS_PER_PAGE = 32
_KMEANS_ITERATIONS = 8


def _assign_clusters(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's k-means cluster label, using evenly spaced vectors as the initial centroids."""
    n_clusters = math.ceil(
        min(len(vectors) / (3 * ITEMS_PER_PAGE), math.sqrt(len(vectors)))
    )
    centroids = vectors[np.linspace(0, len(vectors) - 1, n_clusters).astype(int)]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(vectors, math.ceil(len(vectors) / 4096))
        labels = np.concatenate(
            [
                (chunk @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)
                for chunk in chunks
            ]
        )
        sums = np.column_stack(
            [np.bincount(labels, column, n_clusters) for column in vectors.T]
        )
        centroids = sums / np.bincount(labels, minlength=n_clusters).clip(1)[:, None]
    return labels


class ItemPages:
    """Item clusters split into pages by descending norm. ``members`` holds each page's items, padded with -1."""

    def __init__(self, vectors: np.ndarray):
        labels = _assign_clusters(vectors)
        order = np.lexsort((-np.linalg.norm(vectors, axis=1), labels))
        clusters = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        pages = [
            page
            for items in clusters
            for page in np.array_split(items, math.ceil(len(items) / ITEMS_PER_PAGE))
        ]
        self.vectors = vectors
        self.members = np.full((len(pages), ITEMS_PER_PAGE), -1)
        self.page_of, self.place_of = np.empty((2, len(vectors)), int)
        for page_idx, items in enumerate(pages):
            self.members[page_idx, : len(items)] = items
            self.page_of[items], self.place_of[items] = page_idx, np.arange(len(items))
        self._paged = vectors[self.members]
        self._means = np.array([vectors[items].mean(0) for items in pages])
        self._spreads = np.sqrt([vectors[items].var(0).mean() for items in pages])
        self._needed = {}

    def promise(self, user_factors: np.ndarray) -> np.ndarray:
        """Optimistically estimate each page's top score as its mean plus two standard deviations (Bruch et al. 2024)."""
        return (
            user_factors @ self._means.T
            + 2 * np.linalg.norm(user_factors, axis=1, keepdims=True) * self._spreads
        )

    def probes_needed(self, sample_factors: np.ndarray, k: int, recall: float) -> int:
        """Return the number of pages to probe to reach ``recall`` on the sample users' top ``k`` items."""
        if (k, recall) not in self._needed:
            page_ranks = np.argsort(
                np.argsort(-self.promise(sample_factors), axis=1), axis=1
            )
            top_items = (
                np.argsort(self.vectors @ -user_vector)[:k]
                for user_vector in sample_factors
            )
            probe_counts = [
                1 + ranks[self.page_of[items]]
                for items, ranks in zip(top_items, page_ranks)
            ]
            self._needed[k, recall] = int(
                np.quantile(probe_counts or len(self.members), recall, method="higher")
            )
        return self._needed[k, recall]

    def scores(self, user_factors: np.ndarray, probed_pages: np.ndarray) -> np.ndarray:
        """Return each user's dot products with the items in their probed pages, with shape (user, probe, item)."""
        scores = np.empty((probed_pages.size, ITEMS_PER_PAGE))
        page_order = np.argsort(probed_pages, axis=None)
        for probes in np.split(
            page_order, np.flatnonzero(np.diff(probed_pages.ravel()[page_order])) + 1
        ):
            scores[probes] = (
                user_factors[probes // probed_pages.shape[1]]
                @ self._paged[probed_pages.flat[probes[0]]].T
            )
        return scores.reshape(*probed_pages.shape, ITEMS_PER_PAGE)
