"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language sample. With ``c``
phrases in ``n`` bytes and a sample of ``m`` bytes, ``c * (log2(m) + 8) / n`` estimates the text's
cross entropy under that language: each phrase is encoded as a sample offset plus a length byte. The
logarithm compensates for the longer matches in larger samples, and the length byte prevents a bias
towards labels with tiny samples. The language with the lowest estimate is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chipledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from chipledger.llm.automaton import SuffixAutomaton
from chipledger.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_arrow,
    map_batches,
)
from chipledger.llm.corpus import repartition_if_small, valid_text
from chipledger.llm.words import LETTER, MARK, classify, normalise_text
from chipledger.llm.workspace import Workspace

UNDETERMINED = "und"

# Parsing is vectorised across blocks of this many bytes. Phrases cannot cross block boundaries.
BLOCK_BYTES = 512
_CHUNK_BYTES = 3 << 20
_LENGTH_BITS = 8
_SAMPLE_MARGIN = 32
_PREDICTION_SCHEMA = (
    StructType().add("lang_pred", "string").add("score", "double").add("fit", "double")
)


class LanguageModel(NamedTuple):
    """The fitted model for one language."""

    name: str
    sample_bytes: int
    automaton: SuffixAutomaton


def is_held_out(folds: int = 5) -> Column:
    """Flag about one in ``folds`` rows as the holdout set. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def fit_language_models(
    labelled: DataFrame,
    *,
    sample_passages: int = 256,
    passage_chars: int = 256,
    max_languages: int = 256,
) -> list[LanguageModel]:
    """Build a suffix automaton for each value of ``lang`` from a bounded sample of ``text``.

    One passage is extracted from each text at a hash-derived offset. Passages are deduplicated and
    those with the smallest hashes are sampled, so the sample depends only on ``text`` and ``lang``.
    Rows with a null or ``und`` label, or with no letters in the passage, are ignored.

    Args:
        sample_passages: Maximum number of training passages per language.
        passage_chars: Passage length in characters.
        max_languages: Raise ``ValueError`` if there are more labels than this. Together with the
            other two limits it bounds the model size, at 36 bytes per sample byte.
    """
    max_offset = F.greatest(F.length("text") - passage_chars, F.lit(0))
    start = (F.pmod(F.xxhash64("text"), max_offset + 1) + 1).cast("int")
    passages = (
        labelled.where(F.col("lang") != UNDETERMINED)
        .select(
            "lang",
            F.make_valid_utf8(F.substring("text", start, passage_chars)).alias("text"),
        )
        .where(F.col("text").rlike(r"\p{L}"))
    )
    with Workspace(labelled.sparkSession) as work:
        passages = work.save(passages.distinct())
        counts = work.save(passages.groupBy("lang").count())
        if counts.count() > max_languages:
            raise ValueError(
                f"the labels name more than max_languages={max_languages} languages"
            )
        samples = _sample_passages_by_hash(
            passages.join(F.broadcast(counts), "lang"), sample_passages
        )
        schema = "lang string, sample_bytes long, sources binary, symbols binary, targets binary"
        model_rows = sorted(map_batches(samples, _build_automata, schema).collect())
    return [
        LanguageModel(
            name,
            size,
            SuffixAutomaton(*(np.frombuffer(buffer, np.int32) for buffer in buffers)),
        )
        for name, size, *buffers in model_rows
    ]


def identify_languages(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit`` to every row, based only on its full ``text``.

    Text is normalised to lower-case letters with single spaces between words. ``score`` is the
    relative reduction in cross entropy from the second-best language to the best: at most 1, and
    near 0 for text that matches no language or two equally well. ``fit`` distinguishes those cases:
    it is the relative reduction from a no-language baseline when each block uses its own best
    language. Ties resolve to the first name, with score 0. Null text or text without letters is
    labelled ``und`` with both metrics at 0, as is every text if ``languages`` is empty.

    Rows are classified independently, without a shuffle, so null and duplicate ids are preserved.
    Existing columns with any of the three names are replaced, and empty input returns no rows.
    """
    model_tuples = [
        (name, size, tuple(automaton)) for name, size, automaton in languages
    ]
    broadcast_models = docs.sparkSession.sparkContext.broadcast(model_tuples)

    def predict_partition(batches: Batches) -> Batches:
        models = [
            LanguageModel(name, size, SuffixAutomaton(*arrays))
            for name, size, arrays in broadcast_models.value
        ]
        for chunk in split_batches(batches, "text", _CHUNK_BYTES):
            names, *metrics = _predict_languages(
                RaggedArray.of_bytes(chunk["text"]), models
            )
            prediction_cols = [pa.array(names, pa.string()), *map(pa.array, metrics)]
            yield pa.record_batch(
                [chunk["row"], *prediction_cols],
                names=["row", *_PREDICTION_SCHEMA.names],
            )

    inputs = repartition_if_small(docs.drop(*_PREDICTION_SCHEMA.names)).select(
        F.struct("*").alias("row"), valid_text()
    )
    predictions = map_arrow(
        inputs,
        predict_partition,
        StructType([inputs.schema["row"], *_PREDICTION_SCHEMA]),
    )
    return predictions.select("row.*", *_PREDICTION_SCHEMA.names)


def _sample_passages_by_hash(passages: DataFrame, sample_size: int) -> DataFrame:
    """Concatenate each language's ``sample_size`` lowest-hash passages into one ``text``.

    Hashes of distinct passages are uniform, so the per-language ``count`` gives a threshold that
    filters out most rows before the shuffle. About twice ``sample_size`` passages are aggregated
    per language, regardless of input size.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    sorted_passages = F.sort_array(F.collect_list(F.struct(uniform_hash, "text")))
    return (
        passages.where(
            uniform_hash / 2.0**63 * F.col("count") < 2 * sample_size + _SAMPLE_MARGIN
        )
        .groupBy("lang")
        .agg(
            F.array_join(F.slice(sorted_passages, 1, sample_size)["text"], " ").alias(
                "text"
            )
        )
    )


def _build_automata(batches: Batches) -> Iterator[Columns]:
    for row in split_batches(batches, "text", 1):
        sample = normalise_text(
            classify(RaggedArray.of_bytes(row["text"])), MARK
        ).values
        automaton = SuffixAutomaton.of(sample.tobytes())
        yield row["lang"], [len(sample)], *([array.tobytes()] for array in automaton)


def _predict_languages(
    texts: RaggedArray, languages: list[LanguageModel]
) -> tuple[np.ndarray, ...]:
    names = np.full(len(texts.lengths), UNDETERMINED, object)
    scores, fits = np.zeros((2, len(names)))
    characters = classify(texts)
    has_letters = RaggedArray(characters.kinds == LETTER, texts.offsets).sums()
    if not languages or not has_letters.any():
        return names, scores, fits

    blocks, block_offsets = _to_padded_blocks(normalise_text(characters, MARK))
    block_sizes = np.count_nonzero(blocks, axis=0)
    phrase_counts = [
        model.automaton.count_phrases(blocks) - (BLOCK_BYTES - block_sizes)
        for model in languages
    ]
    bits_per_phrase = (
        np.log2([model.sample_bytes for model in languages]) + _LENGTH_BITS
    )
    # The no-language baseline costs one phrase per byte. It is never predicted but can rank second.
    block_costs = np.vstack(
        [phrase_counts * bits_per_phrase[:, None], block_sizes * bits_per_phrase.min()]
    )
    costs = np.array(
        [RaggedArray(row, block_offsets).sums()[has_letters] for row in block_costs]
    )
    best, runner_up = np.sort(costs, axis=0)[:2]
    names[has_letters] = np.array([model.name for model in languages], object)[
        costs[:-1].argmin(axis=0)
    ]
    scores[has_letters] = 1 - best / runner_up
    fits[has_letters] = (
        1
        - RaggedArray(block_costs.min(axis=0), block_offsets).sums()[has_letters]
        / costs[-1]
    )
    return names, scores, fits


def _to_padded_blocks(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one zero-padded column per block, and each text's column offset."""
    block_counts = -(-texts.lengths // BLOCK_BYTES)
    starts = np.repeat(texts.offsets[:-1], block_counts) + BLOCK_BYTES * concat_ranges(
        0, block_counts
    )
    padded = np.concatenate([texts.values, np.zeros(BLOCK_BYTES, np.uint8)])
    blocks = np.lib.stride_tricks.sliding_window_view(padded, BLOCK_BYTES)[starts]
    blocks *= (
        np.arange(BLOCK_BYTES)
        < (np.repeat(texts.offsets[1:], block_counts) - starts)[:, None]
    )
    return np.ascontiguousarray(blocks.T), lengths_to_offsets(block_counts)
