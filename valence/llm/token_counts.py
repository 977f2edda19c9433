"""Exact SentencePiece token counts, also for documents too long to encode in one piece.

A long text is encoded in overlapping chunks with offsets. Two
neighbouring chunks are spliced at a boundary that both encodings have and that
no piece of the vocabulary can cross, so the tokens on either side do not
depend on each other and the spliced count equals that of the whole text. When
the overlap holds no such boundary, it is widened, at worst to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from valence.llm.words import text_slices

SPACE = "▁"
CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256


@lru_cache(maxsize=2)
def load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def words_are_independent(model: bytes) -> bool:
    """True when no piece continues past the end of a word into the space after it."""
    processor = load_processor(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(SPACE in piece.lstrip(SPACE) for piece in pieces)


def _boundaries(processor, text: bytes, begin: int, end: int) -> list[int]:
    """Where each token of ``text[begin:end]`` begins, as byte positions in ``text``."""
    encoded = processor.encode(text[begin:end].decode(), return_type="proto")
    return [begin + piece.begin for piece in encoded.pieces]


def _character(text: bytes, at: int) -> int:
    """The start of the character that holds byte ``at``."""
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _stable(text: bytes, at: int) -> bool:
    """A space that follows a visible character starts a new word in every encoding of the text."""
    return text[at : at + 1] == b" " and at > 0 and text[at - 1] != 32 and not text.endswith(SPACE.encode(), 0, at)


def count_long(model: bytes, text: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """Tokens of a UTF-8 ``text``, encoded in chunks of ``chunk`` bytes that share ``overlap`` bytes."""
    processor = load_processor(model)
    if len(text) <= chunk or not words_are_independent(model):
        return len(processor.encode(text.decode()))
    total, kept_from, begin, end = 0, 0, 0, _character(text, chunk)
    tokens, step = _boundaries(processor, text, begin, end), chunk
    while end < len(text):
        shared = overlap
        while True:
            next_begin = max(begin, _character(text, end - shared)) if shared < end else begin
            next_end = _character(text, min(len(text), end + step))
            following = _boundaries(processor, text, next_begin, next_end)
            common = set(tokens).intersection(following)
            splice = max((at for at in common if max(next_begin, kept_from) < at < end and _stable(text, at)), default=None)
            if splice is not None:
                total += sum(kept_from <= at < splice for at in tokens)
                kept_from, step = splice, chunk
                break
            if next_begin == begin:
                step *= 2
                break
            shared *= 4
        begin, end, tokens = next_begin, next_end, following
    return total + sum(at >= kept_from for at in tokens)


def count_tokens(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    One row per input row, in the input's partitions, without a shuffle. A null
    text counts as an empty one; null and repeated ids are passed through. The
    model file is read once, where the job starts, and sent with the task.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    id_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_processor(model)
        for part in text_slices(batches):
            texts = part.column("text").fill_null("")
            lengths, values = pc.binary_length(texts).to_pylist(), texts.to_pylist()
            short = iter(processor.encode([t for t, n in zip(values, lengths) if n <= CHUNK_BYTES], num_threads=1))
            tokens = [len(next(short)) if n <= CHUNK_BYTES else count_long(model, t.encode()) for t, n in zip(values, lengths)]
            counted = pa.array(tokens, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pc.binary_length(texts).cast(pa.int64()), counted, pc.greater(counted, limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
