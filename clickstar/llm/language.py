"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent networks read a text's bytes, one forwards and one
backwards. At every byte their joint state gives a probability per language,
and a text's probabilities are the means over all its bytes. Texts are read in
windows of ``WINDOW`` bytes, many side by side. Training runs in NumPy, by
backpropagation through time, on a bounded sample of labelled texts: up to
``SAMPLE`` per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, byte_rows, free_name, read_table, schema_with, with_columns

SAMPLE = 400
STATE = 8
WINDOW = 128
TRAINING_WINDOW = 64
STEPS = 400
BATCH = 256
SEED = 42
UNKNOWN = "und"

# No UTF-8 text holds this byte: it fills the last window of a text.
FILL = 0xFF
# Windows read side by side.
ABREAST = 2048


def gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear gate from 0 to 1."""
    return np.clip(x * np.float32(0.25) + np.float32(0.5), 0, 1)


def step(inputs: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One byte further: the new state, and the parts that training needs."""
    carried = recurrent @ state
    gates = gate(inputs[: 2 * STATE] + carried[: 2 * STATE])
    keep, reset = gates[:STATE], gates[STATE:]
    fresh = np.clip(inputs[2 * STATE :] + reset * carried[2 * STATE :], -1, 1)
    return fresh + keep * (state - fresh), gates, fresh, carried


def windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into rows of ``width`` bytes, and the first row of each text; every text has a row."""
    counts = np.array([max(1, -(-len(t) // width)) for t in texts])
    first = np.cumsum(counts) - counts
    flat = np.full(int(counts.sum()) * width, FILL, np.uint8)
    for text, at in zip(texts, first * width):
        flat[at : at + len(text)] = np.frombuffer(text, np.uint8)
    return flat.reshape(-1, width), first


class LanguageModel:
    """The trained network: per direction an input table and a recurrent matrix, then one output layer."""

    def __init__(self, languages: list[str], rng: np.random.Generator) -> None:
        self.languages = languages
        scale = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.inputs = [scale(3 * STATE, 256), scale(3 * STATE, 256)]
        self.recurrent = [scale(3 * STATE, STATE), scale(3 * STATE, STATE)]
        self.out, self.bias = scale(len(languages), 2 * STATE), np.zeros((len(languages), 1), np.float32)

    def position_chances(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        logits = self.out[:, :STATE] @ ahead + self.out[:, STATE:] @ back + self.bias
        logits = np.exp(logits - logits.max(axis=0))
        return logits / logits.sum(axis=0)

    def window_sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum of each window's position probabilities, one column a language."""
        sums = np.zeros((len(self.languages), len(rows)), np.float32)
        columns = np.ascontiguousarray(rows.T)
        state = np.zeros((STATE, len(rows)), np.float32)
        ahead = []
        for column in columns:
            state = step(np.take(self.inputs[0], column, axis=1), self.recurrent[0], state)[0]
            ahead.append(state)
        state = np.zeros_like(state)
        for column in columns[::-1]:
            state = step(np.take(self.inputs[1], column, axis=1), self.recurrent[1], state)[0]
            sums += self.position_chances(ahead.pop(), state) * (column != FILL)
        return sums.T

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean position probabilities of each whole text; even ones for an empty text."""
        rows, first = windows(texts, WINDOW)
        sums = np.concatenate([self.window_sums(rows[i : i + ABREAST]) for i in range(0, len(rows), ABREAST)])
        sums = np.add.reduceat(sums.astype(np.float64), first, axis=0)
        total = sums.sum(axis=1, keepdims=True)
        return np.where(total > 0, sums / np.maximum(total, 1e-9), 1 / len(self.languages))

    def gradients(self, rows: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean log loss over all positions."""
        width, many = rows.shape[1], len(rows)
        traces, states = [], []
        for way in (0, 1):
            state, trace, column_states = np.zeros((STATE, many), np.float32), [], []
            for column in rows.T[:: 1 - 2 * way]:
                new, *parts = step(np.take(self.inputs[way], column, axis=1), self.recurrent[way], state)
                trace.append((column, state, *parts))
                column_states.append(new)
                state = new
            traces.append(trace)
            states.append(column_states[:: 1 - 2 * way])
        into_out, into_bias = np.zeros_like(self.out), np.zeros_like(self.bias)
        errors: list[list[np.ndarray]] = [[], []]
        for i in range(width):
            error = self.position_chances(states[0][i], states[1][i])
            error[label, np.arange(many)] -= 1
            error *= (rows[:, i] != FILL) / np.float32(width * many)
            both = np.concatenate([states[0][i], states[1][i]])
            into_out += error @ both.T
            into_bias += error.sum(axis=1, keepdims=True)
            back = self.out.T @ error
            errors[0].append(back[:STATE])
            errors[1].append(back[STATE:])
        found = []
        for way in (0, 1):
            into_inputs, into_recurrent = np.zeros((256, 3 * STATE), np.float32), np.zeros_like(self.recurrent[way])
            later = np.zeros((STATE, many), np.float32)
            for (column, state, gates, fresh, carried), error in zip(reversed(traces[way]), errors[way][:: 2 * way - 1]):
                error = error + later
                keep, reset = gates[:STATE], gates[STATE:]
                into_fresh = error * (1 - keep) * (np.abs(fresh) < 1)
                into_gates = np.concatenate([error * (state - fresh), into_fresh * carried[2 * STATE :]])
                into_gates *= np.float32(0.25) * ((gates > 0) & (gates < 1))
                np.add.at(into_inputs, column, np.concatenate([into_gates, into_fresh]).T)
                into_carried = np.concatenate([into_gates, into_fresh * reset])
                into_recurrent += into_carried @ state.T
                later = error * keep + self.recurrent[way].T @ into_carried
            found += [into_inputs.T, into_recurrent]
        return [*found, into_out, into_bias]


def train(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """Fit the network on labelled texts, each language equally often."""
    rng = np.random.default_rng(SEED)
    languages = sorted(set(labels))
    model = LanguageModel(languages, rng)
    rows, first = windows(texts, TRAINING_WINDOW)
    owner = np.searchsorted(first, np.arange(len(rows)), side="right") - 1
    label = np.searchsorted(languages, labels)[owner]
    of = [np.flatnonzero(label == i) for i in range(len(languages))]
    weights = [model.inputs[0], model.recurrent[0], model.inputs[1], model.recurrent[1], model.out, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, STEPS + 1):
        chosen = np.array([rng.choice(of[i]) for i in rng.integers(0, len(languages), BATCH)])
        for w, g, m, s in zip(weights, model.gradients(rows[chosen], label[chosen]), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            rate = 0.02 * min(1, 2 * (1 - t / (STEPS + 1)))
            w -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
    return model


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel | None:
    """Train on up to ``SAMPLE`` texts per language, chosen by a hash of ``key``; None without labelled text."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = Window.partitionBy(lang).orderBy(F.xxhash64(key), key)
    chosen = usable.select(key, lang).withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE)
    found = usable.join(F.broadcast(chosen.select(key)), key).select(key, lang, text).distinct().orderBy(key, lang, text).toArrow()
    if not found.num_rows:
        return None
    return train([t.encode() for t in found.column(text).to_pylist()], found.column(lang).to_pylist())


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability.

    Null texts and texts without any letter get ``und`` and 0, as does every
    text when there is no model. Other columns are kept; columns that already
    have these names are replaced. Ties go to the first language by name.
    """
    bound_batches(df.sparkSession)
    mark = free_name(df, "legible")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            legible = batch.column(mark).to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if model and legible.any():
                texts = byte_rows(batch.column(text))
                chances = model.predict([t for t, ok in zip(texts, legible) if ok])
                names[legible] = np.array(model.languages, object)[chances.argmax(axis=1)]
                scores[legible] = chances.max(axis=1)
            kept = batch.select([n for n in batch.schema.names if n != mark])
            yield with_columns(kept, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    schema = schema_with(df, "lang_pred string, score double")
    legible = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return df.withColumn(mark, legible).mapInArrow(batches, schema)


def held_out(key: str = "doc_id") -> Column:
    """The quarter of documents that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every whole document, learnt from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
