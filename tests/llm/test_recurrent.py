"""The recurrent network in windows and lanes against a plain version that takes one symbol after the other."""

from __future__ import annotations

import numpy as np

from reelhouse.llm import recurrent


def plain_log_probability(flat: np.ndarray, document: np.ndarray, begin: int) -> float:
    w = {name: view.astype(float) for name, view in recurrent._views(flat).items()}
    size, state, total, previous = recurrent.HIDDEN, np.zeros(recurrent.HIDDEN), 0.0, begin
    for symbol in document:
        given, mixed = w["inputs"][previous], state @ w["state"]
        reset, update = (1 / (1 + np.exp(-(given[k:k + size] + mixed[k:k + size]))) for k in (0, size))
        new = np.tanh(given[2 * size:] + reset * mixed[2 * size:])
        state = update * state + (1 - update) * new
        kind, place = divmod(int(symbol), recurrent.CLASS_SIZE)
        for scores, chosen in ((np.append(state, 1) @ w["classes"], kind), (np.append(state, 1) @ w["places"][kind], place)):
            total += scores[chosen] - np.log(np.exp(scores).sum())
        previous = symbol
    return total


def test_whole_documents_score_as_symbol_by_symbol():
    random = np.random.default_rng(3)
    lengths = [1, 2, 23, 24, 25, 49, 700, *random.integers(1, 60, 300)]  # more documents than lanes, some over many windows
    documents = [random.integers(0, recurrent.SYMBOLS, n).astype(np.int32) for n in lengths]
    weights = recurrent.start_weights() * np.float32(8)
    found = recurrent.log_probabilities(weights, documents, 5)
    expected = [plain_log_probability(weights, d, 5) for d in documents]
    np.testing.assert_allclose(found, expected, rtol=1e-4, atol=1e-3)


def test_training_lowers_the_loss_of_a_pattern():
    pattern = [np.tile(np.array([40, 77, 500], np.int32), 30) for _ in range(300)]
    start = recurrent.start_weights()
    trainer = recurrent.Trainer(start)
    for _ in range(5):
        trainer.learn(pattern, 5)
    before, after = (recurrent.log_probabilities(w, pattern[:1], 5)[0] for w in (start, trainer.flat))
    assert after > 0.6 * before  # both are negative
