"""Encoding documents into the pieces of a SentencePiece vocabulary, and decoding them.

A giant document is cut into parts, each a row of its own, so that neither a row nor a call of the encoder grows with the
document. Two neighbouring characters that stand together in no piece of the vocabulary always go to different pieces.
Cut between such characters, parts are encoded exactly as within the whole text, also where it has no spaces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.tables import table

PART = 16_384  # characters, up to the next place between two pieces
MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
_BEFORE = "\n"  # put before later parts, which must not begin like a text of their own; no piece joins it to anything


class PieceModel:
    """A SentencePiece model given as bytes, with a table of its pieces for decoding many ids at once."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=data)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        silent = [p.is_control(i) or p.is_unknown(i) for i in range(len(pieces))]
        self.followers: dict[str, set[str]] = {}
        for i, piece in enumerate(pieces):
            if not silent[i] and not p.is_byte(i):
                for one, other in zip(piece, piece[1:]):
                    self.followers.setdefault(one, set()).add(other)
        if _BEFORE in self.followers or any(_BEFORE in others for others in self.followers.values()):
            raise ValueError("the model has pieces that hold a line break and more")
        self.n_before = len(p.encode(_BEFORE))
        self.texts = np.array([b"" if quiet else bytes([int(piece[3:5], 16)]) if p.is_byte(i) else piece.replace(SPACE, " ").encode()
                               for i, (piece, quiet) in enumerate(zip(pieces, silent))], object)

    def part_pattern(self, part: int) -> str:
        """A pattern that matches a text part by part: ``part`` characters and those that may share a piece with the last."""
        escaped = lambda c: r"\x20\x{2581}" if c == SPACE else f"\\x{{{ord(c):x}}}"
        joined = "|".join(f"(?<=[{escaped(one)}])[{''.join(map(escaped, sorted(others)))}]" for one, others in sorted(self.followers.items()))
        return f"(?s).{{{part}}}(?:{joined})*+|.++"

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.texts[ids]).decode("utf-8", "replace")


_models: dict[bytes, PieceModel] = {}


def _model(data: bytes) -> PieceModel:
    """The model, built once per Python process."""
    if data not in _models:
        _models.clear()
        _models[data] = PieceModel(data)
    return _models[data]


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default ``MODEL_FILE`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, part: int = PART) -> DataFrame:
    """Encode ``text`` of every row: ``row`` (the input row without its text), ``part`` and ``ids``.

    The parts' ids in order are those that the model gives for the whole text. A short text is part 0 alone; a null or
    empty one is part 0 without ids. Other columns may have any name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, n_before = _model(model).processor, _model(model).n_before
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                rows = batch.slice(at, 128)
                later = [n > 0 for n in rows.column("part").to_pylist()]
                texts = [_BEFORE + t if more else t for t, more in zip(rows.column("piece").to_pylist(), later)]
                ids = [np.array(x[n_before if more else 0:], np.int32) for x, more in zip(processor.encode(texts, num_threads=1), later)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("part"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["row", "part", "ids"])

    text = F.coalesce("text", F.lit(""))
    pieces = F.when(F.char_length(text) <= part, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(_model(model).part_pattern(part)), F.lit(0)))
    others = F.struct(*(c for c in docs.columns if c != "text"))
    rows = docs.select(others.alias("row"), F.posexplode(pieces).alias("part", "piece"))
    return rows.mapInArrow(run, rows.select("row", "part", F.array().cast("array<int>").alias("ids")).schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, the text of each part; a document's parts in order make up its text.

    A text comes back exactly, but for the character U+2581, which the vocabulary uses for a space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids, part in zip(batch.column("ids"), batch.column("part").to_pylist()):
                texts.append(_model(model).decode(ids.values.to_numpy())[part == 0:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, encoded.withColumn("text", F.lit("")).schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as piece ids, with the length and digest of the text that each part's ids decode to."""
    model = read_model()
    encoded = encode(table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return decode(encoded, model).select(
        "row.doc_id", "part", "ids", F.char_length("text").alias("decoded_chars"), F.sha2("text", 256).alias("decoded_sha256"))
