"""SentencePiece encoding and decoding of DataFrame columns."""

from __future__ import annotations

import os
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tableferry.llm.batches import iter_text_blocks, make_text_udf
from tableferry.llm.piece_model import PieceModel
from tableferry.llm.piece_transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each distinct word is tokenized once per block, so larger blocks trade memory for speed.
_BLOCK_BYTES = 2**20
_DECODED_ROWS = 256


class Tokenizer:
    """Shuffle-free column functions that produce the same ids and text as the SentencePiece library.

    The model is compiled once and broadcast; its size depends only on the vocabulary. ``model_path``
    defaults to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    Each row is processed independently and in full, so duplicate rows, extra columns and empty tables
    need no special handling.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        broadcast_model = spark.sparkContext.broadcast(_compile(path.read_bytes()))
        self._load: Callable[[], PieceTransducer] = lambda: pickle.loads(
            broadcast_model.value
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids.

        Null and empty texts produce no tokens. Control strings such as ``</s>`` are treated as ordinary text.
        """
        return self._apply(PieceTransducer.encode, "array<int>", text)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in each text."""
        return self._apply(
            lambda machine, texts: pc.list_value_length(machine.encode(texts)),
            "int",
            text,
        )

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``round_trips``, which is true if decoding reproduces the text.

        The round trip fails when normalization is lossy, for example when ``▁`` is read as a space.
        """
        return self._apply(
            _encode_and_verify,
            "struct<token_ids: array<int>, round_trips: boolean>",
            text,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control ids are skipped, null and out-of-range ids decode to the model's unknown-token marker,
        and each byte that is not part of a valid character decodes to U+FFFD.
        """
        load_transducer = self._load

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            machine = load_transducer()
            for sequences in batches:
                for start in range(0, len(sequences), _DECODED_ROWS):
                    yield machine.decode(sequences.slice(start, _DECODED_ROWS))

        return arrow_udf(decode, "string")(
            (col(ids) if isinstance(ids, str) else ids).cast("array<bigint>")
        )

    def _apply(
        self,
        func: Callable[[PieceTransducer, pa.Array], pa.Array],
        return_type: str,
        text: Column | str,
    ) -> Column:
        load_transducer = self._load

        def make_batch_func() -> Callable[[pa.Array], pa.Array]:
            machine = load_transducer()
            return lambda texts: func(machine, texts)

        return make_text_udf(make_batch_func, return_type, _BLOCK_BYTES)(text)


@lru_cache(maxsize=2)
def _compile(model: bytes) -> bytes:
    return cloudpickle.dumps(PieceTransducer(PieceModel.parse(model)))


def _encode_and_verify(machine: PieceTransducer, texts: pa.Array) -> pa.Array:
    ids = machine.encode(texts)
    round_trips = [
        pc.equal(machine.decode(ids[block]), texts[block].fill_null(""))
        for block in iter_text_blocks(texts)
    ]
    return pa.StructArray.from_arrays(
        [ids, pa.concat_arrays(round_trips)], ["token_ids", "round_trips"]
    )
