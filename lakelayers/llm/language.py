"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read a stretch of text from either end. Together they
label every byte with a language, and the mean over all bytes of a document is
its prediction. Training runs in numpy, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from lakelayers.llm.texts import map_texts, sampled

STRETCH = 64
UNKNOWN = "und"


@dataclass
class Network:
    """``languages`` and the weights of both directions.

    For each direction: ``inputs`` (256 x 3H, a byte's part of the update gate,
    the reset gate and the candidate), ``gates`` (H x 2H), ``candidate``
    (H x H) and ``output`` (H x languages). ``bias`` belongs to the output.
    """

    languages: list[str]
    layers: list[dict]
    bias: object


def read(layer: dict, stretches, reverse: bool, trace: list | None = None):
    """The hidden states of one direction, by position: (length, rows, H).

    ``stretches`` has a column for each stretch. ``trace`` gets what
    backpropagation needs of each step.
    """
    import numpy as np

    length, rows = stretches.shape
    size = len(layer["gates"])
    state = np.zeros((rows, size), np.float32)
    states = np.empty((length, rows, size), np.float32)
    for t in range(length - 1, -1, -1) if reverse else range(length):
        inputs = layer["inputs"][stretches[t]]
        # The logistic function is half of tanh of half, plus a half.
        gates = np.tanh((inputs[:, : 2 * size] + state @ layer["gates"]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        update, reset = gates[:, :size], gates[:, size:]
        inner = state @ layer["candidate"]
        fresh = np.tanh(inputs[:, 2 * size :] + reset * inner)
        if trace is not None:
            trace.append((t, state, update, reset, inner, fresh))
        state = fresh + update * (state - fresh)
        states[t] = state
    return states


def learn(layer: dict, stretches, trace: list, slope) -> dict:
    """Backpropagation through time: gradients from those of the hidden states."""
    import numpy as np

    change = {name: np.zeros_like(weights) for name, weights in layer.items()}
    carried = np.zeros_like(slope[0])
    for t, before, update, reset, inner, fresh in reversed(trace):
        carried = carried + slope[t]
        to_fresh = carried * (1 - update) * (1 - fresh**2)
        to_update = carried * (before - fresh) * update * (1 - update)
        to_reset = to_fresh * inner * reset * (1 - reset)
        gates = np.concatenate([to_update, to_reset], axis=1)
        np.add.at(change["inputs"], stretches[t], np.concatenate([gates, to_fresh], axis=1))
        change["gates"] += before.T @ gates
        change["candidate"] += before.T @ (to_fresh * reset)
        carried = carried * update + gates @ layer["gates"].T + (to_fresh * reset) @ layer["candidate"].T
    return change


def label(network: Network, stretches):
    """Each language's probability at every position: (length, rows, languages)."""
    import numpy as np

    forward, backward = network.layers
    scores = read(forward, stretches, False) @ forward["output"] + read(backward, stretches, True) @ backward["output"]
    scores = np.exp(scores + network.bias)
    return scores / scores.sum(axis=2, keepdims=True)


def stretches_of(text: bytes):
    """A text's bytes in rows of ``STRETCH``, the last one filled up with zeros."""
    import numpy as np

    return np.frombuffer(text.ljust(-(-len(text) // STRETCH) * STRETCH, b"\0"), np.uint8).reshape(-1, STRETCH)


def labelled_sample(
    docs: DataFrame, text_column: str, language: str, per_language: int = 400, max_chars: int = 20_000
) -> list[tuple[bytes, str]]:
    """Texts and languages of about ``per_language`` documents of each language, up to ``max_chars`` long."""
    rows = sampled(docs.select(language, F.col(text_column).cast("binary").alias("text")).where(F.length(text_column) <= max_chars), language, per_language)
    return [(bytes(text), name) for name, text in rows.toLocalIterator()]


def train(sample: list[tuple[bytes, str]], hidden: int = 12, rounds: int = 400, batch: int = 128, seed: int = 7) -> Network | None:
    """Fit a network to labelled texts; None if there are none with any text.

    Each round takes stretches of equally many texts of each language. Adam
    sets the steps.
    """
    import numpy as np

    rng = np.random.default_rng(seed)
    languages = sorted({name for text, name in sample if text})
    if not languages:
        return None
    pools = [np.concatenate([stretches_of(t.lower()) for t, n in sample if t and n == name]) for name in languages]

    def weights(*shape):
        return rng.normal(0, 0.3, shape).astype(np.float32)

    layers = [
        {"inputs": weights(256, 3 * hidden), "gates": weights(hidden, 2 * hidden), "candidate": weights(hidden, hidden),
         "output": weights(hidden, len(languages))}
        for _ in range(2)
    ]
    network = Network(languages, layers, np.zeros(len(languages), np.float32))
    parameters = [layer[name] for layer in layers for name in layer] + [network.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    each = -(-batch // len(languages))
    target = np.repeat(np.arange(len(languages)), each)
    for k in range(1, rounds + 1):
        taken = np.concatenate([pool[rng.integers(0, len(pool), each)] for pool in pools]).T.copy()
        traces = [], []
        states = [read(layer, taken, bool(i), traces[i]) for i, layer in enumerate(layers)]
        scores = np.exp(states[0] @ layers[0]["output"] + states[1] @ layers[1]["output"] + network.bias)
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(len(target)), target] -= 1
        error = (error * (taken > 0)[:, :, None] / taken.size).astype(np.float32)
        changes = []
        for layer, seen, trace in zip(layers, states, traces, strict=True):
            change = learn(layer, taken, trace, error @ layer["output"].T)
            change["output"] = np.einsum("trh,trl->hl", seen, error)
            changes += [change[name] for name in layer]
        changes.append(error.sum(axis=(0, 1)))
        for p, change, (mean, square) in zip(parameters, changes, moments, strict=True):
            mean += 0.1 * (change - mean)
            square += 0.01 * (change**2 - square)
            p -= 0.02 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return network


def predict(docs: DataFrame, id_column: str, text_column: str, network: Network | None) -> DataFrame:
    """``lang_pred`` and ``score`` of each whole text.

    The score is the mean probability of the predicted language over all bytes.
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        import numpy as np

        own = shared.value

        def analyse(texts):
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if own and any(map(str.isalpha, t.decode("utf-8", "replace")))]
            if known:
                rows = [stretches_of(texts[i].lower()) for i in known]
                owner = np.repeat(np.arange(len(known)), [len(r) for r in rows])
                rows = np.concatenate(rows)
                sums = np.zeros((len(known), len(own.languages)))
                for start in range(0, len(rows), 2048):
                    taken = rows[start : start + 2048].T.copy()
                    np.add.at(sums, owner[start : start + 2048], (label(own, taken) * (taken > 0)[:, :, None]).sum(axis=0))
                sums /= sums.sum(axis=1, keepdims=True)
                scores[known] = sums.max(axis=1)
                for i, best in zip(known, sums.argmax(axis=1), strict=True):
                    names[i] = own.languages[best]
            return [names, scores]

        return analyse

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_texts(docs, [id_column], text_column, make, fields)
