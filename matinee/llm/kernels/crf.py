"""A linear-chain conditional random field over word shapes (Lafferty, McCallum and Pereira 2001).

Labels use BIO encoding: 0 is outside any span, 2k + 1 begins a span of kind k and 2k + 2 continues it.
Each line is a separate chain, with an implicit label 0 before and after it.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import gather_row_positions, lengths_to_offsets
from matinee.llm.kernels.texts import (
    build_byte_table,
    changes,
    classify_bytes,
    to_code_point_offsets,
    split_long_texts,
    flat,
    hash_spans,
    runs,
    tokenize_whitespace,
)

# Tagging uses about 80 bytes of memory per byte of text.
SLICE_BYTES = 2**18
_MARGIN_BYTES = 2**12
_TOKEN_BREAK = re.compile(rb"[\s,;:]")

WORD, SHAPE, SHORT_SHAPE, CLASSES, CLASSES_AND_SIZE = range(5)
# Feature templates, as (attribute, offset from the current token).
TEMPLATES = (
    *((WORD, offset) for offset in (-3, -2, -1, 0, 1)),
    *(
        (attribute, offset)
        for attribute in (SHAPE, SHORT_SHAPE)
        for offset in (-2, -1, 0, 1, 2)
    ),
    (SHAPE, 3),
    (CLASSES, -1),
    (CLASSES, 0),
    (CLASSES_AND_SIZE, 0),
)
# The separator is long enough that no template reads tokens from an adjacent text.
_BETWEEN_TEXTS = "\n\n\n"
_MIN_SIGHTINGS = 3
_LINES_PER_STEP = 64

_WORD_BYTE = build_byte_table(lambda byte: byte.isalnum() or not byte.isascii())
_JOINER = build_byte_table(lambda byte: byte in b"@._-+/%'")
_VISIBLE = build_byte_table(lambda byte: byte == b"\n" or not byte.isspace())
_SHAPE = build_byte_table(
    lambda byte: ord(
        "X"
        if byte.isupper()
        else "d" if byte.isdigit() else "x" if _WORD_BYTE[byte[0]] else byte
    )
)
_CLASS_BIT = build_byte_table(lambda shape: 1 << (b"xXd@.".find(shape) + 1))
_SIZE_STEPS = (2, 3, 5, 8, 12, 16, 20, 21, 32)
# Common given names that are not ordinary words. They get their own class bit, or a different one before a capitalised token.
GIVEN_NAMES = """
    Aaron Adam Ahmed Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara
    Benjamin Brian Carlos Carmen Catherine Charles Charlotte Christine Christopher Claire Claudia Daniel David Deborah
    Diego Donald Edward Elena Elizabeth Emily Emma Eric Fatima Francisco François George Giovanni Hannah Hans Helen
    Henry Hiroshi Isabel Isabelle Ivan Jacob Jacques James Jane Jason Javier Jean Jeffrey Jennifer Jessica John Jonathan
    Jorge José Joseph Joshua Juan Julia Julie Jürgen Karen Katherine Kenneth Kevin Klaus Laura Linda Lisa Louis Lucas
    Luis Manuel Marco Margaret Maria María Marie Mary Matthew Melissa Michael Michel Michelle Miguel Mohammed Monika
    Nancy Nathalie Nicholas Nicolas Nicole Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Philippe
    Pierre Priya Rachel Rahul Rebecca Richard Robert Ryan Sabine Samuel Sandra Sara Sarah Simon Sofia Sophie Stefan
    Stephanie Stephen Steven Susan Thomas Timothy Ursula William Wolfgang Yuki
""".split()
_GIVEN_HASHES = tokenize_whitespace(pa.array(GIVEN_NAMES)).hashes
_TITLE_CASE = 0b110
_GIVEN_BIT = np.uint64(64)
_FULL_NAME_BIT = np.uint64(128)


class Tokens(NamedTuple):
    """Tokens (words including internal punctuation, other symbols, and line breaks) and their attribute hashes."""

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_break: np.ndarray
    attributes: list[np.ndarray]


def _classify_byte_shapes(data: bytes) -> np.ndarray:
    """Return each byte's shape. Latin-1 capitals are C3 followed by 80 to 9E; other non-ASCII letters count as lowercase."""
    shape = classify_bytes(data, _SHAPE).copy()
    values = np.frombuffer(data, np.uint8)
    accented = np.flatnonzero(values == 0xC3)
    shape[accented[values[accented + 1] < 0x9F]] = ord("X")
    return shape


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize all texts into one concatenated token sequence."""
    data, bounds = flat(texts, after=_BETWEEN_TEXTS)
    in_word = classify_bytes(data, _WORD_BYTE).astype(bool)
    in_word[1:-1] |= (
        classify_bytes(data, _JOINER).view(bool)[1:-1] & in_word[:-2] & in_word[2:]
    )
    continues = in_word & np.roll(in_word, 1)
    visible = classify_bytes(data, _VISIBLE).view(bool)
    starts = np.flatnonzero(visible & ~continues)
    ends = np.flatnonzero(visible & ~np.roll(continues, -1)) + 1
    shape = _classify_byte_shapes(data)
    run_starts = np.flatnonzero(visible & (changes(shape) | ~continues))
    short_shape = shape[run_starts].tobytes()
    short_starts = np.flatnonzero(~continues[run_starts])
    classes = np.bitwise_or.reduceat(
        classify_bytes(short_shape, _CLASS_BIT), short_starts
    ).astype(np.uint64)
    word_hashes = hash_spans(data.lower(), starts, ends)
    title_case_idx = np.flatnonzero(classes == _TITLE_CASE)
    given_name_idx = title_case_idx[np.isin(word_hashes[title_case_idx], _GIVEN_HASHES)]
    classes[given_name_idx] |= np.where(
        shape[starts[given_name_idx + 1]] == ord("X"), _FULL_NAME_BIT, _GIVEN_BIT
    )
    attributes = [
        word_hashes,
        hash_spans(shape.tobytes(), starts, ends),
        hash_spans(
            short_shape, short_starts, np.append(short_starts, len(short_shape))[1:]
        ),
        classes,
        classes | np.digitize(ends - starts, _SIZE_STEPS).astype(np.uint64) << 8,
    ]
    return Tokens(data, bounds, starts, ends, shape[starts] == ord("\n"), attributes)


def feature_rows(tokens: Tokens, vocabularies: list[np.ndarray]) -> np.ndarray:
    """Return the weight row index for each template and token. Out-of-vocabulary values share one row per template."""
    vocab_ids = [
        pc.index_in(values, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
        for values, vocab in zip(tokens.attributes, vocabularies)
    ]
    base_rows = lengths_to_offsets(
        [len(vocabularies[attribute]) + 1 for attribute, _ in TEMPLATES]
    ).tolist()
    return np.stack(
        [
            np.roll(vocab_ids[attribute], -offset) + base
            for (attribute, offset), base in zip(TEMPLATES, base_rows)
        ]
    )


def emission_scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute the emission score of each label at each token."""
    scores = np.zeros((rows.shape[1], weights.shape[1]), weights.dtype)
    for start in range(0, len(scores), 4096):
        for template_rows in rows[:, start : start + 4096]:
            scores[start : start + 4096] += weights.take(template_rows, axis=0)
    return scores


def _token_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return all chains' token indices at each time step. Longest chains come first, so each keeps its index across steps."""
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[order[:count]] + position for position, count in enumerate(n_active)]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on a batch of chains. Tokens outside every chain get label 0."""
    steps = _token_indices_by_step(starts, lengths)
    trellis = []
    labels = np.zeros(len(scores) + 1, np.int64)
    for tokens in steps:
        path_scores = (
            (trellis[-1][:, None, : len(tokens)] + transitions[..., None]).max(0)
            if trellis
            else transitions[:1].T
        )
        path_scores = path_scores + scores[tokens].T
        trellis.append(path_scores - path_scores.max(axis=0))
    for tokens, step_scores in zip(reversed(steps), reversed(trellis)):
        labels[tokens] = (step_scores + transitions[:, labels[tokens + 1]]).argmax(
            axis=0
        )
    return labels[:-1]


def decode(
    scores: np.ndarray, transitions: np.ndarray, is_break: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label sequence for every line.

    Where label 0's score margin exceeds the maximum gain from any two transitions, every optimal path passes
    through it. Splitting there preserves the result and avoids decoding a very long line as a single chain.
    """
    max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    starts, ends = runs(((scores + max_gain).argmax(axis=1) > 0) & ~is_break)
    return viterbi(scores, transitions, starts, ends - starts)


def marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on concatenated chains and return per-token label probabilities and expected transition counts."""
    steps = _token_indices_by_step(lengths_to_offsets(lengths)[:-1], lengths)
    exp_transitions = np.exp(transitions)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = np.empty_like(emissions)
    backward = np.empty_like(emissions)
    prev_forward = np.zeros_like(emissions)
    prev_forward[steps[0], 0], backward[:] = 1, exp_transitions[:, 0]
    for position, tokens in enumerate(steps):
        if position:
            prev_forward[tokens] = forward[tokens - 1] / forward[tokens - 1].sum(
                axis=1, keepdims=True
            )
        forward[tokens] = prev_forward[tokens] @ exp_transitions * emissions[tokens]
    for tokens in reversed(steps[1:]):
        message = (emissions[tokens] * backward[tokens]) @ exp_transitions.T
        backward[tokens - 1] = message / message.sum(axis=1, keepdims=True)
    backward /= (forward * backward).sum(axis=1, keepdims=True)
    probs = forward * backward
    expected_counts = prev_forward.T @ (emissions * backward) * exp_transitions
    expected_counts[:, 0] += probs[np.cumsum(lengths) - 1].sum(axis=0)
    return probs, expected_counts


def _spans_to_labels(
    tokens: Tokens, spans: list[list[tuple[str, int, int]]], kinds: list[str]
) -> np.ndarray:
    bounds, starts, ends = (
        to_code_point_offsets(tokens.data, offsets)
        for offsets in (tokens.bounds, tokens.starts, tokens.ends)
    )
    labels = np.zeros(len(starts), np.int64)
    for text_start, text_end, text_spans in zip(bounds, bounds[1:], spans):
        for kind, start, end in text_spans:
            start_token = np.searchsorted(ends, text_start + max(start, 0), "right")
            end_token = np.searchsorted(starts, min(text_start + end, text_end))
            labels[start_token:end_token] = 2 * kinds.index(kind) + 2
            labels[start_token:end_token][:1] -= 1
    return np.where(tokens.is_break, 0, labels)


def fit(
    texts: list[str],
    spans: list[list[tuple[str, int, int]]],
    epochs: int,
    learning_rate: float,
    l2: float,
) -> dict:
    """Maximise the L2-regularised conditional likelihood of the spans with AdaGrad on mini-batches of lines."""
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    tokens = tokenize(pa.array(texts, pa.string()))
    n_labels = 2 * len(kinds) + 1
    value_counts = (
        np.unique(values, return_counts=True) for values in tokens.attributes
    )
    vocabularies = [values[counts >= _MIN_SIGHTINGS] for values, counts in value_counts]
    rows = feature_rows(tokens, vocabularies)
    labels = _spans_to_labels(tokens, spans, kinds)
    parameters = np.zeros(
        (
            sum(len(vocabularies[attribute]) + 1 for attribute, _ in TEMPLATES)
            + n_labels,
            n_labels,
        )
    )
    weights = parameters[:-n_labels]
    transitions = parameters[-n_labels:]
    grad_sq_sum = np.ones_like(parameters)
    line_bounds = np.column_stack(runs(~tokens.is_break)).ravel()
    rng = np.random.default_rng(0)
    n_lines = len(line_bounds) // 2
    for _ in range(epochs):
        shuffled = 2 * rng.permutation(n_lines)
        for batch_start in range(0, n_lines, _LINES_PER_STEP):
            line_idx, token_idx = gather_row_positions(
                line_bounds, shuffled[batch_start : batch_start + _LINES_PER_STEP]
            )
            errors, transition_grad = marginals(
                emission_scores(weights, rows[:, token_idx]),
                transitions,
                np.bincount(line_idx),
            )
            errors[np.arange(len(token_idx)), labels[token_idx]] -= 1
            target_idx = np.union1d(token_idx, token_idx + 1)
            np.subtract.at(
                transition_grad, (labels[target_idx - 1], labels[target_idx]), 1
            )
            active_rows = rows[:, token_idx].ravel()
            label_grads = [
                np.bincount(active_rows, np.tile(column, len(TEMPLATES)), len(weights))
                for column in errors.T
            ]
            gradient = (
                np.vstack([np.column_stack(label_grads), transition_grad])
                + l2 * (line_idx[-1] + 1) / n_lines * parameters
            )
            grad_sq_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    fitted_params = {
        "weights": weights.astype(np.float32),
        "transitions": transitions.astype(np.float32),
    }
    return {"kinds": kinds, "vocabularies": vocabularies, **fitted_params}


def tag(model: dict, texts: pa.Array) -> list[tuple[int, str, int, int]]:
    """Return the predicted spans as (text, kind, start, end), with code point offsets.

    A text longer than ``SLICE_BYTES`` is tagged in overlapping windows. Each has a margin on both sides that is far
    wider than the context features and chains depend on, and keeps only the spans that start between the margins.
    """
    if len(texts) != 1 or pc.binary_length(texts)[0].as_py() <= SLICE_BYTES:
        return _tag_unwindowed(model, texts)
    parts, _ = split_long_texts(texts, _TOKEN_BREAK, _MARGIN_BYTES)
    offsets = lengths_to_offsets(pc.utf8_length(parts).to_numpy()).tolist()
    step = SLICE_BYTES // _MARGIN_BYTES
    results = []
    for start_part in range(0, len(parts), step):
        context_start, end_part = max(start_part - 1, 0), min(
            start_part + step, len(parts)
        )
        window, shift = (
            pa.array(["".join(parts[context_start : end_part + 1].to_pylist())]),
            offsets[context_start],
        )
        spans = (
            (0, kind, start + shift, end + shift)
            for _, kind, start, end in _tag_unwindowed(model, window)
        )
        results += [
            span for span in spans if offsets[start_part] <= span[2] < offsets[end_part]
        ]
    return results


def _tag_unwindowed(model: dict, texts: pa.Array) -> list[tuple[int, str, int, int]]:
    tokens = tokenize(texts)
    scores = emission_scores(
        model["weights"], feature_rows(tokens, model["vocabularies"])
    )
    labels = decode(scores, model["transitions"], tokens.is_break)
    kind_ids = (labels - 1) // 2
    continues = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
    first_tokens = np.flatnonzero((labels > 0) & ~continues)
    last_tokens = np.flatnonzero((labels > 0) & ~np.roll(continues, -1))
    text_ids = np.searchsorted(tokens.bounds, tokens.starts[first_tokens], "right") - 1
    byte_offsets = np.stack(
        [tokens.bounds[text_ids], tokens.starts[first_tokens], tokens.ends[last_tokens]]
    )
    text_starts, starts, ends = to_code_point_offsets(tokens.data, byte_offsets)
    kind_names = [model["kinds"][kind_id] for kind_id in kind_ids[first_tokens]]
    return list(
        zip(
            text_ids.tolist(),
            kind_names,
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )
    )
