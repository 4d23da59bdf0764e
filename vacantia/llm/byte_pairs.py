"""Byte-level BPE encoding by the last token of every prefix, and decoding.

For each prefix of a byte string exactly one token can end its encoding.
With that token stored for all prefixes, appending bytes leaves everything
before them as it is, and after an edit only the prefixes beyond it are
worked out again. The tokens of any prefix follow from the stored ones,
read backwards.

A token may follow another only if no merge would have crossed the border
between them. The tokens of a vocabulary that merging never reaches are left
out, except where a whole piece equals one.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from vacantia.llm.tables import read, small_batches

#: Splits a text into pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_NEVER = 1 << 40
#: Bounds of what a worker remembers; a full memory is emptied and filled anew.
_CACHE_PIECES = 200_000
_CACHE_PREFIXES = 600_000
#: Pieces up to so many bytes share the last tokens of their common prefixes.
_SHORT = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes and decodes with one vocabulary; made once in each Python worker."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.find = regex.compile(pieces).findall
        self._sides: dict[int, tuple[list, list]] = {}
        self._borders: dict[tuple[int, int], bool] = {}
        self._cache: dict[str, tuple[int, ...]] = {}
        self._prefixes: dict[bytes, int] = {}
        self._starts = {token[:i] for token in ranks for i in range(1, len(token) + 1)}

    def _parts(self, token: bytes) -> list[bytes]:
        """The two parts (or one byte) that the last merge of ``token`` joins; more when merging never reaches it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, rank: int) -> tuple[list, list]:
        """What stands at the left and right edge of a token while it is merged: (bytes, rank of the merge that ends it)."""
        found = self._sides.get(rank)
        if found is None:
            token = self.tokens[rank]
            parts = self._parts(token)
            if len(parts) > 2:
                found = ([], [])
            elif len(parts) == 1:
                found = ([(token, _NEVER)], [(token, _NEVER)])
            else:
                left, right = self._edges(self.ranks[parts[0]])[0], self._edges(self.ranks[parts[1]])[1]
                reached = left and right
                found = tuple([*((t, min(end, rank)) for t, end in side), (token, _NEVER)] if reached else []
                              for side in (left, right))
            self._sides[rank] = found
        return found

    def _border_holds(self, a: int, b: int) -> bool:
        """Whether ``a`` then ``b`` is what merging makes of their bytes."""
        known = self._borders.get((a, b))
        if known is None:
            rights, lefts = self._edges(a)[1], self._edges(b)[0]
            known, i, j = bool(rights and lefts), 0, 0
            while known and i < len(rights) and j < len(lefts):
                (x, x_ends), (y, y_ends) = rights[i], lefts[j]
                crossing = self.ranks.get(x + y, _NEVER)
                # Of equal merges the leftmost goes first.
                known = not (crossing < x_ends and crossing <= y_ends and crossing < _NEVER)
                i, j = (i + 1, j) if x_ends <= y_ends else (i, j + 1)
            if len(self._borders) > 2_000_000:
                self._borders.clear()
            self._borders[a, b] = known
        return known

    def extend(self, data: bytes, last: list[int], keep: int = 0) -> list[int]:
        """The last token of every prefix of ``data``, of which the first ``keep`` prefixes in ``last`` still hold.

        ``last[i]`` is for the prefix of i + 1 bytes. Pass the list of an
        earlier string that agrees in its first ``keep`` bytes.
        """
        size = len(data)
        last = last[:keep] + [-1] * (size - keep)
        ranks, starts = self.ranks, self._starts
        longest = max(map(len, ranks)) if keep else 0
        for i in range(max(0, keep - longest), size):
            before = last[i - 1] if i else -1
            for end in range(i + 1, size + 1):
                part = data[i:end]
                if part not in starts:
                    break
                if end > keep and last[end - 1] < 0 and (rank := ranks.get(part)) is not None and (
                        self._border_holds(before, rank) if i else self._edges(rank)[0]):
                    last[end - 1] = rank
        return last

    def read_back(self, last: list[int]) -> list[int]:
        """The tokens of the whole string, from the last token of its prefixes."""
        out, at = [], len(last)
        while at:
            out.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return out[::-1]

    def _last_token(self, prefix: bytes) -> int:
        """The token that ends ``prefix``; kept, as are those of the shorter prefixes it was worked out from."""
        found = self._prefixes.get(prefix)
        if found is None:
            for i in range(len(prefix)):
                rank = self.ranks.get(prefix[i:])
                if rank is not None and (
                        self._border_holds(self._last_token(prefix[:i]), rank) if i else self._edges(rank)[0]):
                    found = self._prefixes[prefix] = rank
                    break
        return found

    def _short(self, data: bytes) -> tuple[int, ...]:
        """Tokens of a short string, from the prefixes that it needs and that earlier strings may have had."""
        if len(self._prefixes) >= _CACHE_PREFIXES:
            self._prefixes.clear()
        out = []
        while data:
            out.append(self._last_token(data))
            data = data[:-len(self.tokens[out[-1]])]
        return tuple(out[::-1])

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            found = (whole,)
        elif len(data) <= _SHORT:
            found = self._short(data)
        else:
            found = tuple(self.read_back(self.extend(data, [])))
        if len(piece) < 64:
            if len(self._cache) >= _CACHE_PIECES:
                self._cache.clear()
            self._cache[piece] = found
        return found

    def encode(self, text: str) -> list[int]:
        known = self._cache.get
        return list(chain.from_iterable([known(piece) or self._piece(piece) for piece in self.find(text)]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _coded(ranks, digests: bool):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in small_batches(batches):
            columns = [[], [], []]
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                data = encoder.decode(ids)
                columns[0].append(len(ids))
                columns[1].append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() if digests else ids)
                columns[2].append(hashlib.sha256(data).hexdigest() if digests else data)
            kinds = [pa.int64(), *([pa.string()] * 2 if digests else [pa.list_(pa.int32()), pa.binary()])]
            made = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *made], ["doc_id", "n_tokens", "ids", "decoded"])

    return code


def encode_texts(documents: DataFrame, rank_file: str, digests: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): the tokens of every whole text, and the bytes that they decode to.

    Needs columns doc_id and text; further ones are ignored. A null or empty
    text has no tokens. Repeated rows each get a row, and an empty table gives
    none. With ``digests``, ids and decoded are lower-case
    SHA-256 hex strings of the comma-joined decimal ids and of the bytes, for
    checks that needn't move them.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kinds = "string, decoded string" if digests else "array<int>, decoded binary"
    return documents.select("doc_id", "text").mapInArrow(
        _coded(ranks, digests), f"{documents.select('doc_id').schema['doc_id'].simpleString().replace(':', ' ')}, "
                                f"n_tokens long, ids {kinds}")


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, with ``rank_file`` or the one in the folder TOKENIZER_DIR."""
    return encode_texts(read(spark, tables_dir, "documents"), rank_file or default_rank_file(), digests=True).selectExpr(
        "doc_id", "n_tokens", "ids AS ids_sha256", "decoded AS decoded_sha256")
