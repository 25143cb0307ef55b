"""Token ids of whole texts, with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from meterwise.llm.words import slices

#: Word pieces whose ids are remembered in each Python process (about 200 bytes each).
REMEMBERED = 250_000
#: New pieces that are encoded as one text.
TOGETHER = 500
#: A full stop or comma that may be one token with what stands beside it.
_JOINED_STOP = re.compile(r"[.,](?:(?<![^\W_][.,])|(?![^\W_]|[ \n]|\Z))")


def _spaced(text: str) -> str | None:
    """``text`` with a space between pieces that a byte-level tokenizer never joins; null if that isn't plain to see.

    Each piece but the first loses the space it begins with; ``\\0`` begins a piece that has none.
    """
    line = text.replace("\n", " ")
    if not line.isprintable() or "  " in line or line[0] == " " or line[-1] == " " or " ." in line or " ," in line:
        return None
    text = text.replace("\n", " \n")
    if not _JOINED_STOP.search(text):
        text = text.replace(".", " .").replace(",", " ,")
    return "\0" + text


class TextEncoder:
    """Encodes texts as the library does, but each word that recurs only once.

    A byte-level tokenizer splits a text before every single space or line end and around most
    full stops, so the ids of the text are those of its pieces in a row. With other tokenizers,
    and where white space is less plain, texts are encoded whole. So are texts that hold the
    string of an added token, such as an end mark, which the library makes one id.

    Arrow splits the texts and repeats the ids, so Python handles only the different pieces of a call.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses all cores
        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        # Pieces in a row could spell an added token that has white space.
        split = self.tokenizer.pre_tokenizer
        plain = isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space and self.tokenizer.normalizer is None
        self.by_piece = plain and not any(re.search(r"\s", token) for token in added)
        self.known: dict[str, bytes] = {}
        # A token of a byte-level vocabulary is spelled with one character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece. Those that begin with white space are encoded many at a time."""
        alone = [p for p in pieces if p[0] in "\0.,"]
        out = dict(zip(alone, self._ids([p.removeprefix("\0") for p in alone])))
        rest = [p for p in pieces if p[0] not in "\0.,"]
        texts = [p if p[0] == "\n" else " " + p for p in rest]
        groups = self._ids(["".join(texts[i : i + TOGETHER]) for i in range(0, len(texts), TOGETHER)])
        ids = b"".join(groups)
        # The tokens of all pieces in a row end where the pieces end.
        ends = np.cumsum(self.token_bytes[np.frombuffer(ids, np.uint32)])
        stops = 4 * (np.searchsorted(ends, np.cumsum([len(t.encode()) for t in texts])) + 1)
        start = 0
        for piece, stop in zip(rest, stops.tolist()):
            out[piece] = ids[start:stop]
            start = stop
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as unsigned 32-bit integers, little-endian as the machine is."""
        out: list[bytes] = [b""] * len(texts)
        spaced = {i: _spaced(t) if self.by_piece and not self.added.search(t) else None for i, t in enumerate(texts) if t}
        whole = [i for i, text in spaced.items() if text is None]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
            del spaced[i]
        words = pc.split_pattern(pa.array(spaced.values(), pa.large_string()), " ")
        found = words.values.dictionary_encode()
        pieces = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.known.get, pieces))
        new = self._piece_ids([piece for piece, ids in zip(pieces, known) if ids is None])
        piece_ids = pa.array([new[piece] if ids is None else ids for piece, ids in zip(pieces, known)], pa.large_binary())
        word_ids = pa.ListArray.from_arrays(words.offsets, piece_ids.take(found.indices))
        for i, ids in zip(spaced, pc.binary_join(word_ids, pa.scalar(b"", pa.large_binary())).to_pylist()):
            out[i] = ids
        # Words that come first are mostly the frequent ones.
        self.known.update(islice(new.items(), max(0, self.remembered - len(self.known))))
        return out


@cache
def encoder_for(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """The encoder of this process for a vocabulary file; later tasks profit from what it remembers."""
    return TextEncoder(path, remembered)


def token_counts(docs: DataFrame, tokenizer: str, added: int = 1) -> DataFrame:
    """doc_id and n_tokens of every row of ``docs`` (doc_id, text): its ids and ``added`` more, for the end id.

    A column ``place`` of ``docs`` is kept.
    """
    kept = [c for c in docs.columns if c == "place"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        for batch in batches:
            for first, part in slices(batch["text"]):
                sizes = [len(ids) // 4 + added for ids in encoder.encode([x or "" for x in part.to_pylist()])]
                held = [batch[c].slice(first, len(part)) for c in ["doc_id", *kept]]
                yield pa.RecordBatch.from_arrays([*held, pa.array(sizes, pa.int64())], ["doc_id", *kept, "n_tokens"])

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *kept).mapInArrow(count, f"doc_id long, {kinds}n_tokens long")
