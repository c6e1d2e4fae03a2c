"""Language identification using a convolutional network over byte windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.byte_network import PAD_BYTE, ByteNetwork
from tillbook.llm.columns import text_bytes, with_struct_fields
from tillbook.llm.training import sample_ids
from tillbook.storage.folders import Folder
from tillbook.storage.publish import publish_json

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = regex.compile(r"\p{L}")
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``. ``steps`` is the number of training steps taken."""

    languages: tuple[str, ...]
    network: ByteNetwork
    steps: int = 0

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language and its probability, a byte-weighted mean over windows."""
        windows = _to_byte_windows(text)
        if not windows.size or not self.languages:
            return UNDETERMINED, 0.0
        scores = np.zeros(len(self.languages))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = windows[start : start + _WINDOWS_PER_BATCH]
            scores += (batch != PAD_BYTE).sum(axis=1) @ self.network.probabilities(
                batch
            )
        return self.languages[scores.argmax()], scores.max() / scores.sum()

    def save(self, file: Folder) -> None:
        """Save the model as JSON so it can be applied to an unlabelled corpus."""
        publish_json(vars(self) | {"network": self.network.to_json()}, file)

    @classmethod
    def load(cls, file: Folder) -> LanguageModel:
        state = file.parent.read_json(file.name)
        network = ByteNetwork.from_json(state["network"])
        return cls(
            **state | {"languages": tuple(state["languages"]), "network": network}
        )


def fit_language_model(
    docs: DataFrame,
    *,
    sample_size: int = 8_000,
    windows_per_text: int = 8,
    filters_per_width: int = 16,
    tolerance: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``sample_size`` documents.

    The sample is stratified equally by language, and up to ``windows_per_text`` evenly spaced
    windows per text are collected to the driver. Training stops when the cross-entropy no longer
    improves by ``tolerance``. Use more filters when there are many languages.

    Documents with a null id, a null language or no letters are excluded. If none remain, the model
    predicts undetermined for every text.
    """

    @F.arrow_udf("binary")
    def sample_windows(texts: pa.Array) -> pa.Array:
        windows = (_to_byte_windows(text.as_py()) for text in texts)
        sampled = [
            rows[:: 1 + max(len(rows) - 1, 0) // windows_per_text] for rows in windows
        ]
        return pa.array([rows.tobytes() for rows in sampled], pa.binary())

    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    ids = sample_ids(labelled, sample_size, seed, by="lang")
    sample = (
        labelled.join(F.broadcast(ids), "doc_id")
        .select(
            "doc_id", F.struct("lang", sample_windows(text_bytes())).alias("example")
        )
        .groupBy("doc_id")
        .agg(F.min("example").alias("example"))
        .select("example.*")
        .collect()
    )
    examples = sorted((lang, bytes(packed)) for lang, packed in sample if packed)
    languages = tuple(sorted({lang for lang, _ in examples}))
    network = ByteNetwork(
        len(languages), filters_per_width=filters_per_width, seed=seed
    )
    if not examples:
        return LanguageModel(languages, network)
    windows = np.frombuffer(b"".join(packed for _, packed in examples), np.uint8)
    labels = np.repeat(
        [languages.index(lang) for lang, _ in examples],
        [len(packed) // WINDOW_BYTES for _, packed in examples],
    )
    steps = network.fit(windows.reshape(-1, WINDOW_BYTES), labels, tolerance)
    return LanguageModel(languages, network, steps)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, using the full ``text`` as sole input.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that
    sorts first. Long texts are scored in small batches of windows. Duplicate rows are preserved,
    and empty input produces an empty result.
    """
    result_type = pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()})

    @F.arrow_udf("lang_pred string, lang_score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts], result_type)

    return with_struct_fields(docs, predict(text_bytes()))


def _to_byte_windows(text: bytes) -> np.ndarray:
    """Split the lowercased text into padded byte windows; return no rows if it has no letters."""
    decoded = text.decode(errors="replace")
    data = decoded.lower().encode() if _LETTER_PATTERN.search(decoded) else b""
    padding = bytes([PAD_BYTE]) * (-len(data) % WINDOW_BYTES)
    return np.frombuffer(data + padding, np.uint8).reshape(-1, WINDOW_BYTES)
