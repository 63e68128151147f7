"""Test that processing a text in chunks gives the same results as processing it whole."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm.kernels import ftrl, minhash, texts
from tests.llm import corpus


@pytest.mark.parametrize(
    "text",
    [
        corpus.generate_text(0, 900),
        f"two{" ." * 500} words",
        *corpus.EDGE_CASE_TEXTS[2:-1],
    ],
    ids=len,
)
@pytest.mark.parametrize("part_bytes", [1, 7, 300])
def test_features_and_shingles_are_independent_of_chunk_size(
    monkeypatch, text, part_bytes
):
    def compute_results() -> list:
        return [
            *next(ftrl.features(pa.array([text]))),
            *minhash.shingle_sets(pa.array([text]), 5),
        ]

    expected = compute_results()
    monkeypatch.setattr(texts, "SLICE_BYTES", part_bytes)
    assert all(map(np.array_equal, compute_results(), expected))
