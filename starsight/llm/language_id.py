"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 text in stretches of ``STRETCH`` bytes, once forwards and once
backwards, and gives every byte a probability for each language.  A document's language is
the one with the highest mean probability over all its bytes.  The network is small and is
trained here with numpy by backpropagation through time.

All arrays have one column per stretch, and both directions are computed together: the
first half reads from the left, the second half from the right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.tables import record_batch

#: Bytes that the network reads at a time.
STRETCH = 64
#: Stretches computed together.
_COLUMNS = 1024
UNDETERMINED = "und"


def stretches(data: bytes) -> bytes:
    """``data`` with zero bytes after it up to a whole number of stretches."""
    return data.ljust(-(-len(data) // STRETCH) * STRETCH, b"\0")


def _has_letter(text: str | None) -> bool:
    return text is not None and next(filter(str.isalpha, text), None) is not None


@dataclass
class Network:
    """Weights of both directions: of the byte read, of the last state, and of the output.

    Rows of ``read`` and ``keep`` belong to the update gate, the reset gate and the new
    state, in this order.
    """

    languages: list[str]
    read: np.ndarray  # (2, 3 * width, 256)
    keep: np.ndarray  # (2, 3 * width, width)
    tell: np.ndarray  # (2, languages, width)
    bias: np.ndarray  # (languages, 1)

    @classmethod
    def new(cls, languages: list[str], width: int, seed: int = 0) -> "Network":
        pick, size = np.random.default_rng(seed), len(languages)
        draw = lambda scale, *shape: (scale * pick.standard_normal(shape)).astype(np.float32)
        return cls(
            languages, draw(0.3, 2, 3 * width, 256), draw(width**-0.5, 2, 3 * width, width), draw(0.3, 2, size, width), np.zeros((size, 1), np.float32)
        )

    def weights(self) -> list[np.ndarray]:
        return [self.read, self.keep, self.tell, self.bias]

    def run(self, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The probability of each language at each byte, as (place, language, stretch), for
        stretches given as (stretch, place).  ``trace`` collects what training needs."""
        places, width = rows.shape[1], self.keep.shape[2]
        both = np.ascontiguousarray(rows.T)
        state = np.zeros((2, width, len(rows)), np.float32)
        seen = np.empty((2, 3 * width, len(rows)), np.float32)
        scores = np.empty((2, places, len(self.languages), len(rows)), np.float32)
        half = np.float32(0.5)
        for i in range(places):
            np.take(self.read[0], both[i], axis=1, out=seen[0], mode="clip")
            np.take(self.read[1], both[places - 1 - i], axis=1, out=seen[1], mode="clip")
            kept = self.keep @ state
            gates, new = kept[:, : 2 * width], kept[:, 2 * width :]
            gates += seen[:, : 2 * width]
            np.tanh(gates, out=gates)  # the logistic function of twice the sum
            gates *= half
            gates += half
            if trace is not None:
                trace.append((state.copy(), gates, new.copy(), new))
            new *= gates[:, width:]
            new += seen[:, 2 * width :]
            np.tanh(new, out=new)
            state -= new
            state *= gates[:, :width]
            state += new
            told = self.tell @ state
            scores[0, i], scores[1, places - 1 - i] = told
        total = scores[0] + scores[1] + self.bias
        total -= total.max(1, keepdims=True)
        np.exp(total, out=total)
        total /= total.sum(1, keepdims=True)
        return total

    def slopes(self, rows: np.ndarray, wanted: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean negative log-likelihood of the languages ``wanted``, one per stretch, at
        all its bytes, and its derivatives, by backpropagation through time."""
        trace: list = []
        told = self.run(rows, trace)
        places, width, columns = rows.shape[1], self.keep.shape[2], np.arange(len(rows))
        counted = (rows.T > 0) / np.float32(max(np.count_nonzero(rows), 1))
        loss = -float((np.log(told[:, wanted, columns] + 1e-12) * counted).sum())
        told[:, wanted, columns] -= 1
        told *= counted[:, None]
        told = told.astype(np.float32)
        keep, tell = np.zeros_like(self.keep), np.zeros_like(self.tell)
        read = np.empty((places, 2, 3 * width, len(rows)), np.float32)
        after = np.zeros((2, width, len(rows)), np.float32)
        for i in reversed(range(places)):
            before, gates, kept, new = trace[i]
            update, reset = gates[:, :width], gates[:, width:]
            here = np.stack([told[i], told[places - 1 - i]])
            state = new + update * (before - new)
            tell += here @ state.transpose(0, 2, 1)
            after += self.tell.transpose(0, 2, 1) @ here
            inner = after * (1 - update) * (1 - new * new)
            # Gates are logistic functions of twice their sums, so their slopes double.
            moved = np.concatenate(
                [after * (before - new) * 2 * update * (1 - update), inner * kept * 2 * reset * (1 - reset), inner], axis=1
            )
            read[i] = moved
            moved[:, 2 * width :] *= reset
            keep += moved @ before.transpose(0, 2, 1)
            after = after * update + self.keep.transpose(0, 2, 1) @ moved
        by_byte = np.zeros_like(self.read)
        for side, order in enumerate((rows.T, rows.T[::-1])):
            order, sums = order.ravel(), read[:, side].transpose(0, 2, 1).reshape(-1, 3 * width)
            sort = np.argsort(order, kind="stable")
            present, first = np.unique(order[sort], return_index=True)
            by_byte[side][:, present] = np.add.reduceat(sums[sort], first).T
        return loss, [by_byte, keep, tell, told.sum((0, 2))[:, None]]

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of each language over the bytes of each text; texts must not
        be empty.  Zero bytes don't count."""
        rows = np.frombuffer(b"".join(map(stretches, texts)), np.uint8).reshape(-1, STRETCH)
        sums = np.empty((len(rows), len(self.languages)))
        for at in range(0, len(rows), _COLUMNS):
            part = rows[at : at + _COLUMNS]
            sums[at : at + _COLUMNS] = np.einsum("plc,cp->cl", self.run(part), part > 0)
        ends = np.cumsum([-(-len(t) // STRETCH) for t in texts])
        total = np.add.reduceat(sums, np.r_[0, ends[:-1]])
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def train(texts: list[tuple[bytes, str]], width: int = 8, steps: int = 250, columns: int = 384, seed: int = 0) -> Network:
    """A network for the languages of ``texts``, trained on all their stretches in random
    order, with each language equally often, by ``steps`` steps of Adam."""
    languages = sorted({language for _, language in texts})
    network = Network.new(languages, width, seed)
    rows = [
        np.frombuffer(b"".join(stretches(t) for t, own in texts if own == language), np.uint8).reshape(-1, STRETCH)
        for language in languages
    ]
    pick, weights = np.random.default_rng(seed), network.weights()
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    each = max(columns // max(len(languages), 1), 1)
    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        batch = np.concatenate([r[pick.integers(0, len(r), each)] for r in rows])
        _, slopes = network.slopes(batch, np.repeat(np.arange(len(languages)), each))
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        rate = 0.015 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, m, v, s in zip(weights, mean, square, slopes, strict=True):
            s = s / max(size, 1.0)
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 2000, **options) -> Network | None:
    """A network trained on the whole texts of about ``sample_rows`` labelled documents, as
    many of each language as there are, chosen by a hash of their id.  Texts without letters
    and null labels are left out; without any others there is no network."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / len(counts) / n)))
    place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = labelled.where(place < F.element_at(share, F.col("lang"))).select("text", "lang").collect()
    texts = sorted((r["text"].encode(), r["lang"]) for r in chosen if _has_letter(r["text"]))
    return train(texts, **options) if texts else None


LANGUAGES = "doc_id long, lang_pred string, score double"


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's mean probability over all
    bytes) of every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if there
    is no network.  Repeated rows are judged alike.  Ids are 64-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def judged(part: list[tuple[int, bytes]]) -> pa.RecordBatch:
            means = model.pooled([data for _, data in part])
            best = means.argmax(1)
            names = [model.languages[i] for i in best]
            return record_batch(list(zip((key for key, _ in part), names, means.max(1).tolist(), strict=True)), LANGUAGES)

        part, size = [], 0
        for batch in batches:
            rest = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if model is None or not _has_letter(text):
                    rest.append((key, UNDETERMINED, 0.0))
                    continue
                part.append((key, text.encode()))
                size += len(part[-1][1])
                if size >= 8 * _COLUMNS * STRETCH:
                    yield judged(part)
                    part, size = [], 0
            yield record_batch(rest, LANGUAGES)
        if part:
            yield judged(part)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(judge, LANGUAGES)
