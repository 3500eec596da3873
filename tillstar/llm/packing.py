"""Pack tokenized documents into training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, into full windows and a remainder (Ding
et al., 2024). Remainders are bin-packed globally across the corpus. Only their length histogram is
collected to the driver; each piece is then placed by its rank among pieces of the same length.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.arrays import Ragged, concat_ranges
from tillstar.llm.best_fit import Placement, best_fit_decreasing
from tillstar.llm.staging import stored
from tillstar.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from tillstar.operators.frames import create_summary_df
from tillstar.operators.ordering import with_row_number

SEQUENCE_TOKENS = 1024
TOKENIZER_NAME = "byte_bpe_50k.json"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    The output columns are ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``. ``ids``
    holds the piece's token ids as little-endian uint32 values. Each input row is a document
    terminated by ``eos_id``, so a null or empty text yields only that token, a duplicate row is
    packed twice and a null ``doc_id`` stays null. Long texts are split into full windows and a
    remainder. Other columns are ignored regardless of name. Empty input returns no rows.

    Sequence ids are consecutive from 0, and pieces of equal length are placed in ``doc_id`` order.
    The tokenizer file is read on the driver, by default from the directory set in the
    ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)
    pieces = _split_into_pieces(
        docs, Encoder(path.read_text("utf-8")), capacity, eos_id
    )
    return place_pieces(stored(pieces, "token-pieces"), capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece of at most ``capacity`` tokens."""
    histogram = dict(pieces.groupBy("length").count().collect())
    # Each length causes at most two run splits, and each run of sequences is used at most
    # ``capacity`` times, so the plan size is bounded by the capacity rather than the corpus size.
    placements = list(best_fit_decreasing(histogram, capacity)) or [
        Placement(0, 0, 0, 0, 1, 0)
    ]
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_summary_df(pieces.sparkSession, placements, schema)

    ranked = with_row_number(
        pieces, ["doc_id", "start", "tie_break"], "number", by=["length"]
    )
    slot_index = F.col("number") - 1 - F.col("first_piece")
    placed = ranked.join(F.broadcast(plan), "length").filter(
        slot_index.between(0, F.col("sequences") * F.col("each") - 1)
    )
    return placed.select(
        *(name for name in pieces.columns if name != "tie_break"),
        (F.col("first_sequence") + F.call_function("div", slot_index, "each")).alias(
            "sequence_id"
        ),
        (F.col("offset") + slot_index % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``.

    The offsets mark the document boundaries that attention should not cross.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document and split its token ids into full windows and a remainder."""
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = corpus.broadcast(docs.sparkSession, encoder)

    def tokenize(texts: pa.Array) -> dict:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = broadcast_encoder.value.encode(texts)
        ids = Ragged.of_sizes(
            np.insert(encoded.values, encoded.bounds[1:], eos_id), encoded.sizes + 1
        )
        window_counts = -(-ids.sizes // capacity)
        starts = np.repeat(ids.bounds[:-1], window_counts) + capacity * concat_ranges(
            0, window_counts
        )
        windows = Ragged(ids.values, np.append(starts, len(ids.values))).to_binary()
        return {
            "doc_tokens": ids.sizes,
            "windows": Ragged.of_sizes(windows, window_counts).to_lists(),
        }

    tokenize_udf = corpus.chunked_arrow_udf(
        tokenize, "doc_tokens long, windows array<binary>", 1 << 20
    )
    tokenized = docs.select("doc_id", tokenize_udf(corpus.text()).alias("tokens"))
    windows = tokenized.select(
        "doc_id", "tokens.doc_tokens", F.posexplode("tokens.windows")
    )
    return windows.select(
        "doc_id",
        (F.col("pos").cast("long") * capacity).alias("start"),
        (F.octet_length("col") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "doc_tokens",
        F.col("col").alias("ids"),
        F.monotonically_increasing_id().alias("tie_break"),
    )
